"""The jobs, by subject.

The modules of each subject hold DataFrame transformations and the jobs that write their results. Its ``queries``
module applies them to a data folder, and its ``.sql`` files state in plain SQL what those queries return.
"""
