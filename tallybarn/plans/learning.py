"""Jobs that train models on historical accounting data and publish evaluation metrics against a naive baseline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybarn.finance.statement import join_profit_type
from tallybarn.functions.dates import fiscal_year_of
from tallybarn.learning import bayes, examples, forecast
from tallybarn.operators.lineage import materialize
from tallybarn.plans.books import Books
from tallybarn.settings import DEFAULT_SETTINGS, Settings
from tallybarn.sources.tables import read_table
from tallybarn.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def learn_expense_account(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict an account for each expense line in the trailing year, using a classifier trained on earlier lines."""
    warehouse = Warehouse(spark, output_dir)
    examples_df = materialize(
        examples.build_expense_examples(read_table(spark, source_dir, "txn_documents"))
    )
    is_recent = F.col("txn_date") >= settings.trailing_year_start
    model = bayes.train(examples_df.filter(~is_recent))
    predictions_df = bayes.predict(
        model, examples_df.filter(is_recent), ["doc_seq", "line_pos"]
    )
    predictions_df = warehouse.replace("scored_expense_lines", predictions_df)
    _publish_metrics(
        warehouse, "expense_account", bayes.accuracy(model, predictions_df)
    )
    return examples.format_account_suggestions(predictions_df)


def learn_cattle_class(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Classify each mixed-site posting as feedlot or cow-calf, as an alternative to inventory-based allocation.

    The model is trained on class-labelled postings before the trailing year and evaluated on those within it.
    """
    books = Books(spark, source_dir, settings)
    warehouse = Warehouse(spark, output_dir)
    cutoff_date = settings.trailing_year_start
    examples_df = materialize(
        examples.build_cattle_examples(
            books.classified_postings, books.mixed_sites, cutoff_date
        )
    )
    model = bayes.train(examples_df.filter("data_split = 'train'"))
    predictions_df = warehouse.replace(
        "scored_cattle_postings", bayes.predict(model, examples_df, ["row_id"])
    )
    _publish_metrics(
        warehouse,
        "cattle_class",
        bayes.accuracy(model, predictions_df.filter("data_split = 'test'")),
    )
    return examples.format_business_suggestions(predictions_df)


def forecast_monthly_actuals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    fiscal_year: int | None = None,
) -> DataFrame:
    """Forecast a fiscal year's monthly amounts per location and profit type from prior years, as a draft budget.

    Defaults to the last complete fiscal year, so the forecast can be backtested against actuals.
    """
    books = Books(spark, source_dir, settings)
    warehouse = Warehouse(spark, output_dir)
    postings_df = join_profit_type(books.gold_ledger, books.dim_account)
    target_year = fiscal_year or fiscal_year_of(settings.as_of) - 1
    forecast_df = warehouse.replace(
        "budget_draft",
        forecast.forecast_year(postings_df, settings.first_fiscal_year, target_year),
    )
    _publish_metrics(
        warehouse, "budget_draft", forecast.compute_backtest_errors(forecast_df)
    )
    return forecast_df


def _publish_metrics(
    warehouse: Warehouse, model_name: str, metrics_df: DataFrame
) -> None:
    log.info(
        "%s: %s",
        model_name,
        warehouse.replace(f"metrics/{model_name}", metrics_df).first().asDict(),
    )
