"""Constants for the wiki and its dumps. Jobs accept the timestamps as arguments and default to these values."""

ARTICLE_NAMESPACE = 0

# Timestamps of the current history dump (2020-10-12 18:47:03 UTC) and the previous one, in epoch seconds.
DUMP_TIME = 1602528423
EARLIER_DUMP_TIME = 1585766886

# Scoring cutoff for the live revision feed: 2021-04-01 00:00:00 UTC.
FEED_END_TIME = 1617235200

# An edit replaced in less than this many seconds counts as a quick replacement.
QUICK_SECONDS = 3600
