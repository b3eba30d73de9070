"""Column expressions for identifying a revision's contributor."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"\A((?:[0-9]{1,3}\.){3})[0-9]{1,3}\z"
_IPV6 = r"\A((?:[0-9A-Fa-f]{1,4}:){4})(?:[0-9A-Fa-f]{1,4}:){3}[0-9A-Fa-f]{1,4}\z"


def is_registered(author: Column) -> Column:
    """Return true if the ``{ip, username}`` struct has a non-empty username, even if only whitespace. Never null."""
    return F.coalesce(author["username"] != "", F.lit(False))


def contributor_name(author: Column) -> Column:
    """Return the username, falling back to the IP address, or null for a hidden author."""
    return F.when(is_registered(author), author["username"]).otherwise(author["ip"])


def has_contributor_name(author: Column) -> Column:
    """Return true if the username or IP address contains any character other than ASCII whitespace."""
    return F.concat_ws("", author["username"], author["ip"]).rlike(r"\S")


def ip_range(address: Column) -> Column:
    """Return the /24 subnet of an IPv4 address, the /64 of an uncompressed IPv6 address, or else ``other``."""
    return (
        F.when(
            address.rlike(_IPV4),
            F.concat(F.regexp_extract(address, _IPV4, 1), F.lit("0/24")),
        )
        .when(
            address.rlike(_IPV6),
            F.concat(F.lower(F.regexp_extract(address, _IPV6, 1)), F.lit(":/64")),
        )
        .otherwise("other")
    )
