"""Predefined queries: functions that take a SparkSession and a folder of tables and return a DataFrame.

Each runs operators or a job on the tables with default parameters. Jobs publish their side outputs to a new
scratch folder; call them from ``ridelens.plans`` to set the output path or other parameters.
"""
