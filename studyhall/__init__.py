"""studyhall: a Spark warehouse for the logs of an online-learning site.

Raw JSON logs of members, registrations, payments, quiz dimensions and
answers become typed, partitioned tables; those feed member profiles, a
type-2 payment history, daily quiz dimensions, a wide answer-detail table and
paper/question reports.  Every job is a DataFrame -> DataFrame function built
on Spark's own operators, with I/O kept at the edges.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
