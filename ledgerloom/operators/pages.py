"""Parse explorer API responses: JSON objects with a ``status``, a ``message`` and, on success, a ``result`` array."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import utc_date
from ledgerloom.functions.columns import bind_once
from ledgerloom.operators.slicing import span_of
from ledgerloom.scaling.ordering import with_exclusive_prefix_sums
from ledgerloom.schemas import EXPLORER_FIELDS
from ledgerloom.sources.scratch import materialize

# Explorer API constants: the success status, the message for an empty block range and the page size limit.
SUCCESS_STATUS = "1"
EMPTY_MESSAGE = "No transactions found"
MAX_RECORDS_PER_PAGE = 10_000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Spark's JSON parser reformats numbers and returns the same text for an object and a string containing that object.
# To preserve such values, tag them as strings with this marker before parsing. Its delimiters are Unicode noncharacters.
_RAW_VALUE_MARKER = "\ufdd0as-sent\ufdd1"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_PATTERN = rf'"{_STRING_CONTENT_PATTERN}"(?=\s*+:)'
_PLAIN_INTEGER_PATTERN = r"(?:0|-?[1-9]\d*+)(?![.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
# Each match is anchored to the end of the previous one and consumes whole tokens, so it cannot start inside a string.
_NON_PLAIN_NUMBER_OR_STRING_ELEMENT_PATTERN = (
    rf'\G((?:[^"\d:-]++|:\s*+(?:"{_STRING_CONTENT_PATTERN}")?+|{_KEY_PATTERN}|{_PLAIN_INTEGER_PATTERN})*+)'
    rf'(?:({_NUMBER_PATTERN})(?=\s*+[,}}\]])|"({_STRING_CONTENT_PATTERN})")'
)
_STRING_VALUE_PATTERN = rf'\G((?:[^"]++|{_KEY_PATTERN})*+)"({_STRING_CONTENT_PATTERN})"'


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``outcome``, ``message``, ``detail``, ``record_count`` and ``records`` (as JSON strings).

    The outcome is ``ok``, ``empty``, ``error`` or ``unreadable``. The distinction prevents a failed fetch from being
    mistaken for the end of a token's history. ``detail`` is the text an error response returns instead of records.
    ``body`` is set to null for ``ok`` pages, where it would duplicate ``records``.
    """
    # The fallback parse only runs for the few pages whose result is not an array.
    parsed_df = _with_column_evaluated_once(
        pages,
        "response",
        F.coalesce(_parse_response(has_array=True), _parse_response(has_array=False)),
    )
    outcome = (
        F.when(F.isnull("response"), "unreadable")
        .when(
            (F.col("response.status") == SUCCESS_STATUS)
            & F.isnotnull("response.result"),
            "ok",
        )
        .when(F.col("response.message") == EMPTY_MESSAGE, "empty")
        .otherwise("error")
    )
    result = F.from_json(
        F.regexp_replace("body", _STRING_VALUE_PATTERN, f'$1"{_RAW_VALUE_MARKER}$2"'),
        "result string",
    )["result"]
    text_result = bind_once(
        result,
        lambda text: F.when(text.startswith(_RAW_VALUE_MARKER), _strip_markers(text)),
    )
    classified_df = parsed_df.withColumn("outcome", outcome).withColumns(
        {
            "message": _strip_markers(F.col("response.message")),
            "detail": F.when(F.expr("outcome = 'error'"), text_result),
        }
    )
    return classified_df.selectExpr(
        "* EXCEPT (response, body)",
        "if(outcome = 'ok', NULL, body) AS body",
        "if(outcome = 'ok', size(response.result), 0) AS record_count",
        "if(outcome = 'ok', response.result, NULL) AS records",
    )


def filter_failed_pages(classified_df: DataFrame) -> DataFrame:
    """Return the failed pages, whose block ranges must be refetched."""
    return classified_df.filter("outcome IN ('error', 'unreadable')")


def explode_pages(classified_df: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with its index in ``pos``. A page without records yields a null ``pos``.

    Record fields without a dedicated column are collected in ``extra_fields``.
    """
    known_fields = F.lit(list(EXPLORER_FIELDS.values()))
    extra_fields = F.map_filter(
        "fields", lambda name, _: ~F.array_contains(known_fields, name)
    )
    return (
        _explode_records(classified_df)
        .withColumn("extra_fields", extra_fields)
        .selectExpr(
            "* EXCEPT (fields)",
            *(
                f"fields['{field}'] AS {name}"
                for name, field in EXPLORER_FIELDS.items()
            ),
        )
    )


def select_page_records(exploded_df: DataFrame) -> DataFrame:
    """Select the record rows from the output of ``explode_pages``, dropping the page metadata columns."""
    return exploded_df.filter("pos IS NOT NULL").select(
        "page_id", "pos", "token", *EXPLORER_FIELDS, "extra_fields"
    )


def profile_schema_drift(classified_df: DataFrame) -> DataFrame:
    """Return present, blank and absent record counts per token and field, with the first and last dates seen."""
    fetch_date = utc_date(F.unix_seconds("fetched_at")).alias("date_utc")
    records = _explode_records(
        classified_df.select("token", fetch_date, "records")
    ).filter("fields IS NOT NULL")
    # Also count every record under a null field name to get the per-token total in the same pass.
    field_names = records.selectExpr(
        "*", "explode(array_append(array_distinct(map_keys(fields)), NULL)) AS field"
    )
    field_counts = field_names.groupBy("token", "field").agg(
        F.expr("count(*) AS present"),
        F.expr("count_if(coalesce(fields[field], '') = '') AS blank"),
        F.expr("min(date_utc) AS first_date"),
        F.expr("max(date_utc) AS last_date"),
    )
    absent_count = F.max("present").over(Window.partitionBy("token")) - F.col("present")
    drift_df = field_counts.select(
        "token",
        "field",
        "present",
        "blank",
        absent_count.alias("absent"),
        "first_date",
        "last_date",
    )
    return drift_df.filter("field IS NOT NULL")


def compute_block_coverage(classified_df: DataFrame) -> DataFrame:
    """Merge each token's fully fetched block ranges and compute the ``gap_after`` each merged range.

    Pages at the size limit may be truncated, so they are excluded. Uses a sweep line over interval endpoints: a page's
    interval opens just before its first block and closes on its last, and a merged range continues while any is open.
    """
    complete_pages = classified_df.filter(
        f"outcome IN ('ok', 'empty') AND record_count < {MAX_RECORDS_PER_PAGE} AND start_block <= end_block"
    )
    endpoints = complete_pages.selectExpr(
        "token",
        "stack(2, start_block - 1, 1, 0, end_block, 0, 1) AS (block, opens, closes)",
    )
    events = endpoints.groupBy("token", "block").agg(
        F.sum("opens").alias("opens"), F.sum("closes").alias("closes")
    )
    events = materialize(events.withColumn("span", span_of("block")))
    prefix_sums = with_exclusive_prefix_sums(
        events, ["token"], "span", "block", {"opened": "opens", "closed": "closes"}
    )

    is_boundary = "opened = closed OR opened + opens = closed + closes"
    boundaries = materialize(
        prefix_sums.filter(is_boundary).selectExpr("*", "1 AS one")
    )
    indexed_boundaries = with_exclusive_prefix_sums(
        boundaries, ["token"], "span", "block", {"border": "one"}
    )
    # Boundaries alternate between range starts and ends. Each start also ends the gap after the previous range.
    boundary_roles = indexed_boundaries.selectExpr(
        "token",
        "block",
        "opened",
        "explode(if(border % 2 = 0, array('begin', 'next'), array('end'))) AS role",
        "border DIV 2 AS number",
    )
    ranges = boundary_roles.groupBy(
        "token", F.expr("number - int(role = 'next') AS number")
    ).agg(
        F.expr("max(block + 1) FILTER (WHERE role = 'begin') AS first_block"),
        F.expr("max(block) FILTER (WHERE role = 'end') AS last_block"),
        F.expr("max(opened) - min(opened) AS pages"),
        F.expr(
            "max(block) FILTER (WHERE role = 'next') - max(block) FILTER (WHERE role = 'end') AS gap_after"
        ),
    )
    return ranges.filter("number >= 0").drop("number")


@cache
def _parse_response(has_array: bool) -> Column:
    """Parse the body into a struct, returning null unless it is exactly one valid JSON object.

    If ``has_array`` is true, ``result`` must be an array or missing. Otherwise it may be any type and is set to null.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the body is parsed as the
    first element of a two-element array and accepted only if the second element is the appended sentinel.
    """
    sentinel = F.expr("string(octet_length(body))")
    body = F.regexp_replace(
        "body",
        _NON_PLAIN_NUMBER_OR_STRING_ELEMENT_PATTERN,
        f'$1"$2{_RAW_VALUE_MARKER}$3"',
    )
    wrapped_json = F.concat(
        F.lit('{"items":['), body, F.lit(',{"status":"'), sentinel, F.lit('"}]}')
    )
    result_type = "array<string>" if has_array else "string"
    schema = f"items array<struct<status:string,message:string,result:{result_type}>>, corrupt string"

    def extract_valid_response(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["corrupt"].isNull()
            & (F.size(items) == 2)
            & (F.get(items, 1)["status"] == sentinel)
        )
        response = F.when(is_valid, F.get(items, 0))
        return (
            response
            if has_array
            else response.withField("result", F.lit(None).cast("array<string>"))
        )

    return bind_once(
        F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), extract_valid_response
    )


def _explode_records(pages: DataFrame) -> DataFrame:
    """Explode ``records`` into one row per record, with ``pos`` and a ``fields`` map that is null for non-objects."""
    records = pages.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (pos, record)"
    )

    def restore_raw_values(fields: Column) -> Column:
        stripped_fields = F.transform_values(
            fields, lambda _, value: _strip_markers(value)
        )
        return F.when(
            F.col("record").contains(_RAW_VALUE_MARKER), stripped_fields
        ).otherwise(fields)

    return _with_column_evaluated_once(
        records,
        "fields",
        bind_once(F.from_json("record", "map<string,string>"), restore_raw_values),
    ).drop("record")


def _strip_markers(text: Column) -> Column:
    """Strip markers to restore the raw value. Marked numbers inside a serialized object or array are also unquoted."""
    return F.regexp_replace(
        text, f'"({_NUMBER_PATTERN}){_RAW_VALUE_MARKER}"|{_RAW_VALUE_MARKER}', "$1"
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through ``explode`` so the optimizer cannot inline it into every filter that uses it."""
    return df.withColumn(name, F.explode(F.array(value)))
