"""Jobs compared with their DuckDB statements on the shipped tables and on the odd copy."""

import pytest

from millistat.plans import  reports, sql, views

from helpers import duck, same_as_sql


def test_timeframe_grid(spark, sf001):
    same_as_sql(views.reporting_period_grid(spark, sf001), duck(sf001), sql.TIMEFRAME_GRID_SQL)


def test_report_a_summary(spark, data_root):
    path = f"{data_root}/sf0.001"
    same_as_sql(reports.report_a_job(spark, path), duck(path), sql.REPORT_A_SUMMARY_SQL)
