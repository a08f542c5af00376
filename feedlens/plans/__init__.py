"""Jobs: read a folder of input tables and run one whole analysis.

Each job takes ``(spark, data_dir)`` plus keyword parameters whose defaults are the
standard analysis settings in :mod:`feedlens.plans.params`, and returns a lazy
``DataFrame``. Jobs that keep tables write them under the session's checkpoint folder.
"""
