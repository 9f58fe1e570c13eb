"""Data quality reports that profile the JSON documents and explain nulls in gold fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from tarnflow.events import JSON_FIELDS
from tarnflow.functions.documents import extract_json_keys
from tarnflow.functions.numbers import coalesce_zero
from tarnflow.operators.columns import parse_json_columns, extract_typed_field

# Fields present in both metadata and user attributes, mapped to their two gold columns.
DUPLICATE_FIELDS = {
    "tier": ("metadata_user_tier", "user_attributes_tier"),
    "country": ("metadata_country", "user_attributes_country"),
    "account_age": ("metadata_days_since_signup", "user_attributes_signup_days_ago"),
}


def field_quality(bronze: DataFrame) -> DataFrame:
    """For each gold field, count the populated rows and the nulls at each step from raw document to typed value."""
    raw_df = bronze.select(
        *JSON_FIELDS,
        *[isnotnull(document).alias(f"has_{document}") for document in JSON_FIELDS],
    )
    count_exprs = [count("*").alias("rows")]
    report_structs = []
    for document, field_types in JSON_FIELDS.items():
        count_exprs += [
            count_if(f"has_{document}").alias(f"has_{document}"),
            count(document).alias(document),
        ]
        for key, data_type in field_types.items():
            field = f"{document}_{key}"
            raw_value = extract_typed_field(document, key)
            typed_value = extract_typed_field(document, key, data_type)
            count_exprs += [
                count(raw_value).alias(f"has_{field}"),
                count(typed_value).alias(field),
            ]
            report_structs.append(
                f"struct('{field}' AS field, rows - has_{document} AS null_document, "
                f"has_{document} - {document} AS bad_document, {document} - has_{field} AS absent, "
                f"has_{field} - {field} AS unusable, {field} AS filled)"
            )
    return (
        parse_json_columns(raw_df, JSON_FIELDS)
        .agg(*count_exprs)
        .selectExpr(f"inline(array({', '.join(report_structs)}))")
    )


def key_inventory(bronze: DataFrame) -> DataFrame:
    """List each top-level JSON key with its event count, first and last timestamps, and whether gold extracts it."""
    document_structs = [
        struct(lit(name).alias("document"), extract_json_keys(name).alias("keys"))
        for name in JSON_FIELDS
    ]
    is_extracted = lit(False)
    for document, keys in JSON_FIELDS.items():
        is_extracted |= (col("document") == document) & col("json_key").isin(*keys)
    return (
        bronze.select("ts", inline(array(*document_structs)))
        .select("ts", "document", explode("keys").alias("json_key"))
        .groupBy("document", "json_key")
        .agg(
            count("*").alias("events"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
        .withColumn("extracted", is_extracted)
    )


def field_agreement(gold: DataFrame) -> DataFrame:
    """For each duplicated field, report how often its two columns agree and how many users have a mismatch."""
    user_agg_exprs, report_structs = [], []
    for field, (metadata_column, attributes_column) in DUPLICATE_FIELDS.items():
        conditions = {
            "both_null": f"{metadata_column} IS NULL AND {attributes_column} IS NULL",
            "only_metadata": f"{metadata_column} IS NOT NULL AND {attributes_column} IS NULL",
            "only_user_attributes": f"{metadata_column} IS NULL AND {attributes_column} IS NOT NULL",
            "agree": f"{metadata_column} = {attributes_column}",
            "disagree": f"{metadata_column} != {attributes_column}",
        }
        user_agg_exprs += [
            expr(f"count_if({condition}) AS {field}_{name}")
            for name, condition in conditions.items()
        ]
        metrics = {name: coalesce_zero(F.sum(f"{field}_{name}")) for name in conditions}
        metrics["disagreement_rate"] = try_divide(
            metrics["disagree"], metrics["agree"] + metrics["disagree"]
        )
        metrics["disagreeing_users"] = count(
            when(col(f"{field}_disagree") > 0, col("user_id"))
        )
        report_structs.append(
            struct(
                lit(field).alias("field"),
                *(metric.alias(name) for name, metric in metrics.items()),
            )
        )
    return (
        gold.groupBy("user_id")
        .agg(*user_agg_exprs)
        .agg(array(*report_structs).alias("report"))
        .select(inline("report"))
    )
