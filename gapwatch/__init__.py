"""gapwatch: proximity monitoring of robot fleets on Spark.

From a table or stream of robot poses it finds, for each pose, the robot it
is measured against, the distance to it, the stop/resume commands and status
colours this triggers, and writes them as keyed broker records.
"""
