"""End-to-end tests of the forecast jobs, from raw tables to published files, evaluated on held-out days."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.awkward_rows import build_edge_case_tables
from tests.helpers import read_published_csv, run_sql, write_tables
from tillcast.plans import baselines, net_sales
from tillcast.plans.baselines_sql import VALIDATION_DAYS
from tillcast.plans.net_sales_sql import NET_SALES_BACKFILL

SALE_KEYS = ["store_nbr", "item_nbr", "sale_date"]


def assert_beats_weekday_baseline(predictions_pdf, data_dir):
    """Assert that the model's weighted MSE is below the weekday baseline's, and return the model's error.

    Also checks that the predictions cover exactly the validation period, with the correct actuals and weights.
    """
    validation_pdf = run_sql(data_dir, VALIDATION_DAYS).to_pandas()
    joined_pdf = predictions_pdf.merge(
        validation_pdf, on=[*SALE_KEYS, "weight"], validate="one_to_one"
    )
    assert len(joined_pdf) == len(predictions_pdf) == len(validation_pdf)
    np.testing.assert_allclose(joined_pdf.actual_log, joined_pdf.log_sales)
    model_mse, baseline_mse = (
        np.average((forecast - joined_pdf.log_sales) ** 2, weights=joined_pdf.weight)
        for forecast in (joined_pdf.predicted_log, joined_pdf.weekday_4)
    )
    assert model_mse < baseline_mse
    return model_mse


def assert_published_equals(path, expected_pdf, sort_keys):
    actual_pdf = read_published_csv(path).sort_values(sort_keys)
    expected_pdf = expected_pdf.astype(
        {name: str for name in expected_pdf if name == "sale_date"}
    ).sort_values(sort_keys)
    pd.testing.assert_frame_equal(
        actual_pdf.reset_index(drop=True), expected_pdf.reset_index(drop=True)
    )


def test_baseline_jobs_publish_csv_matching_returned_rows(spark, small_dir, tmp_path):
    forecast_pdf = baselines.forecast_weekday_baseline(
        spark, small_dir, output_dir=str(tmp_path)
    ).toPandas()
    assert_published_equals(
        tmp_path / "forecast", forecast_pdf[[*SALE_KEYS, "unit_sales"]], SALE_KEYS
    )
    for short_share in (0.5, 1.0):
        submission = baselines.forecast_blend_submission(
            spark, small_dir, short_share=short_share, output_dir=str(tmp_path)
        )
    submission = submission.toPandas()
    np.testing.assert_allclose(
        submission.unit_sales, np.expm1(submission.log_short.fillna(0)).clip(0, 900)
    )
    assert_published_equals(
        tmp_path / "submission",
        submission[["request_id", "unit_sales"]],
        ["request_id"],
    )


def test_customer_value_model_beats_mean_baseline(spark, medium_dir):
    history_pdf = run_sql(medium_dir, NET_SALES_BACKFILL).to_pandas()
    history_pdf["label"] = np.log1p(
        history_pdf.future12_net_sales.astype(float).clip(lower=0)
    )
    current_pdf = history_pdf[history_pdf.cutoff == datetime(2017, 3, 31)]
    scored_pdf = (
        net_sales.future_net_sales_model(spark, medium_dir)
        .toPandas()
        .merge(current_pdf, how="outer")
    )
    np.testing.assert_allclose(scored_pdf.actual_log, scored_pdf.label, equal_nan=False)
    mean_label = history_pdf.label[history_pdf.cutoff <= datetime(2016, 3, 31)].mean()
    assert ((scored_pdf.label - scored_pdf.predicted_log) ** 2).mean() <= 0.8 * (
        (scored_pdf.label - mean_label) ** 2
    ).mean()


def test_customer_value_predictions_ignore_invoices_after_cutoff(
    spark, awkward_dir, empty_dir, tmp_path
):
    tables = build_edge_case_tables()
    tables["lab_orders"].append(
        (9000, "a", datetime(2017, 3, 31, 0, 0, 1), 10, "New", None)
    )
    tables["lab_order_lines"].append(
        (9000, 9000, "p0", Decimal("5e11"), None, "New", None, None, None)
    )
    before_pdf, after_pdf = (
        net_sales.future_net_sales_model(spark, data_dir)
        .orderBy("doctor_id")
        .toPandas()
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    np.testing.assert_allclose(
        before_pdf.predicted_log, after_pdf.predicted_log, rtol=1e-9
    )
    assert not before_pdf.actual_log.equals(after_pdf.actual_log)
    assert net_sales.future_net_sales_model(spark, empty_dir).isEmpty()
