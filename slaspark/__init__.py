"""Help-desk SLA analytics on Spark.

Reads ticket exports and robot inventory tables, keeps the current version of
every ticket, scopes and enriches the automation-support tickets with their
robot's profile, measures resolution time in holiday-aware business days and
flags SLA compliance.  Everything is expressed as DataFrame plans of native
Spark expressions so that it runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
