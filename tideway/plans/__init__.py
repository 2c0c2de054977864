"""Predefined jobs: functions of ``(spark, data_dir)`` that connect input tables, operators and outputs.

Each job returns its main result. Jobs that also write tables accept an ``output`` directory. If it is
omitted, the tables are written to a temporary directory that lasts as long as the Spark application.
"""
