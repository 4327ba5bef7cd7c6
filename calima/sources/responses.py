"""Parsing, validating and flattening saved JSON responses.

A body is an array with one item per requested city, in request order, or a single object for one city::

    [{"hourly": {"time": ["2024-04-10T00:00", "2024-04-10T01:00"], "pm10": [31.5, null]}}]

Each response is parsed and validated within its own row, so an invalid response can't block the others, and bodies
are never shuffled for the join with their city lists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calima.functions.columns import prevent_inlining
from calima.functions.decimals import DECIMAL_PATTERN
from calima.functions.times import parse_ts
from calima.measures import SOURCES
from calima.operators.city_lists import with_item_index, validate_city_lists
from calima.operators.frames import ensure_min_parallelism
from calima.runtime import checkpoint

OK = "ok"
RESPONSE_KEY = ["run_id", "source"]

# Spark's JSON readers stop after the first complete value. Wrapping the body in an envelope that must be fully parsed
# makes trailing content fail too. ``seal`` is the body's own hash, so a body can't forge the end of the envelope.
_ENVELOPE_SCHEMA = (
    "struct<documents: array<array<{item}>>, seal: bigint, misfit: string>"
)
# Array elements are read as strings and validated afterwards.
_ITEM_SCHEMA = "struct<hourly: map<string, array<string>>>"
# The strings, including quotes, that the reader produces for numbers that overflow a double.
_INFINITY_LITERALS = ['"Infinity"', '"-Infinity"']
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with its parsed contents, without checking them against the city lists.

    ``got`` is the item count, or null for a malformed body. ``fault`` is the first validation error in the
    items. If there is none, ``items`` holds each item's ``times`` and its numeric ``series`` by variable,
    and ``row_count`` is the number of long-format rows they flatten to.
    """
    blocks = F.col("blocks")
    value_strings = F.col("texts")
    validation_error = (
        F.when(F.exists(blocks, lambda block: block["time"].isNull()), "missing_key")
        .when(
            F.exists(blocks, lambda block: F.size(_ragged_series(block)) > 0), "ragged"
        )
        .when(_has_bad_entry(blocks, value_strings), "bad_entry")
    )
    has_overflow = F.arrays_overlap(value_strings, F.lit(_INFINITY_LITERALS))
    items = F.transform(
        F.when(has_overflow, F.transform(blocks, _strip_quotes)).otherwise(blocks),
        _cast_item,
    )
    validated = (
        _parse_hourly_blocks(responses)
        .withColumn("texts", _distinct_value_strings(blocks))
        .withColumn("fault", validation_error)
    )
    parsed = validated.select(
        *RESPONSE_KEY,
        "got",
        "fault",
        F.when(F.col("fault").isNull(), items).alias("items"),
    )
    row_counts = F.transform(
        "items", lambda item: _length(item["times"]) * F.size(item["series"])
    )
    return parsed.withColumn(
        "row_count",
        F.aggregate(
            row_counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count
        ),
    )


def validate_parsed_responses(parsed: DataFrame, run_cities: DataFrame) -> DataFrame:
    """Validate parsed responses against their runs' city lists.

    Adds the ``expected`` item count, the response's ``status``, and a rejection ``reason`` that is null if loadable.
    """
    city_lists = validate_city_lists(run_cities).withColumnRenamed("listed", "expected")
    joined = parsed.join(city_lists, "run_id", "left").fillna(0, "expected")
    status = (
        F.when(F.col("got").isNull(), "malformed")
        .when(F.col("got") != F.col("expected"), "wrong_count")
        .otherwise(F.coalesce("fault", F.lit(OK)))
    )
    reason = F.when(status != OK, status).when(~F.col("accepted"), "bad_city_list")
    return joined.select(
        *parsed.columns, "expected", status.alias("status"), reason.alias("reason")
    ).drop("fault")


def get_complete_runs(response_log: DataFrame) -> DataFrame:
    """Return the runs with at least one requested city and valid responses from both sources, with ``raw_rows``."""
    valid_responses = response_log.filter(
        F.col("reason").isNull()
        & (F.col("expected") > 0)
        & F.col("source").isin(*SOURCES)
    )
    runs = valid_responses.groupBy("run_id").agg(
        F.sum("row_count").alias("raw_rows"), F.count("source").alias("sources")
    )
    return runs.filter(F.col("sources") == len(SOURCES)).drop("sources")


def flatten(
    parsed: DataFrame, response_log: DataFrame, run_cities: DataFrame
) -> DataFrame:
    """Long rows ``(run_id, source, city, ts, variable, value)`` of the responses with no ``reason`` in ``log``."""
    loadable = response_log.filter(F.col("reason").isNull()).select(RESPONSE_KEY)
    city_lookup = with_item_index(run_cities, loadable).join(loadable, "run_id")
    return flatten_items(parsed, city_lookup.select(*RESPONSE_KEY, "item", "city"))


def flatten_items(parsed: DataFrame, city_lookup: DataFrame) -> DataFrame:
    """Join items to their ``city`` on ``run_id``, ``item`` and optionally ``source``, and flatten to long format.

    The join runs while items are still compact arrays, which are exploded afterwards.
    """
    # Parsed responses compress so well that, without the hint, Spark could mistake them for the smaller join side.
    items = parsed.select(
        *RESPONSE_KEY, F.posexplode("items").alias("item", "hourly")
    ).join(city_lookup.hint("shuffle_hash"), city_lookup.drop("city").columns)
    series = items.select(
        *RESPONSE_KEY,
        "city",
        "hourly.times",
        F.explode("hourly.series").alias("variable", "values"),
    )
    readings = series.select(
        *RESPONSE_KEY, "city", "variable", F.inline(F.arrays_zip("times", "values"))
    )
    return readings.select(
        *RESPONSE_KEY,
        "city",
        F.col("times").alias("ts"),
        "variable",
        F.col("values").alias("value"),
    )


def find_ragged_arrays(responses: DataFrame, run_cities: DataFrame) -> DataFrame:
    """Find value arrays that differ in length from their time array, in responses whose items map to cities."""
    block = F.col("block")
    items = _parse_hourly_blocks(responses).select(
        *RESPONSE_KEY, "got", F.posexplode("blocks").alias("item", "block")
    )
    length_mismatches = (
        items.filter(block["time"].isNotNull())
        .select("*", F.explode(_ragged_series(block)).alias("variable", "values"))
        .withColumns(
            {"n_values": _length(F.col("values")), "n_times": _length(block["time"])}
        )
        .drop("block", "values")
    )
    city_counts = validate_city_lists(run_cities).select(
        "run_id", F.col("listed").alias("got")
    )
    errors = checkpoint(
        length_mismatches.join(city_counts, ["run_id", "got"], "left_semi")
    )
    errors_with_city = errors.join(
        with_item_index(run_cities, errors), ["run_id", "item"]
    )
    return errors_with_city.select(
        *RESPONSE_KEY, "pos", "variable", "city", "n_values", "n_times"
    )


def compute_load_counts(
    runs: DataFrame, responses: DataFrame, run_cities: DataFrame
) -> DataFrame:
    """Compute the load outcome per run and source, with counts for loaded responses, without flattening them."""
    series = F.col("items.series")
    values = F.flatten(F.flatten(F.transform(series, F.map_values)))
    variables_per_item = F.transform(
        F.filter("items", lambda item: F.size(item["times"]) > 0)["series"], F.map_keys
    )
    counts = {
        "row_count": F.col("row_count"),
        "null_values": _length(F.filter(values, F.isnull)),
        "variables": _length(F.array_distinct(F.flatten(variables_per_item))),
    }
    response_counts = (
        parse_responses(responses.filter(F.col("source").isin(*SOURCES)))
        .withColumns(counts)
        .drop("items")
    )
    requests = runs.select("run_id", F.explode(F.lit(list(SOURCES))).alias("source"))
    outcome = (
        F.when(F.col("status").isNull(), "absent")
        .when(F.col("reason").isNull(), "loaded")
        .otherwise("refused")
    )
    loaded_counts = [
        F.when(outcome == "loaded", F.col(name)).alias(name) for name in counts
    ]
    joined = requests.join(
        validate_parsed_responses(response_counts, run_cities), RESPONSE_KEY, "left"
    )
    return joined.select(*RESPONSE_KEY, outcome.alias("outcome"), *loaded_counts)


def _parse_hourly_blocks(responses: DataFrame) -> DataFrame:
    """Parse each item's ``hourly`` object into ``blocks``, with null for anything that doesn't match the schema."""
    body = F.col("body")
    typed_envelope = F.col("typed")
    documents = F.col("documents")
    opening_bracket = F.regexp_extract(body, r"\A[ \t\r\n]*+([\[{])", 1)
    body_hash = F.xxhash64(body)
    array_json = F.when(opening_bracket == "[", body).when(
        opening_bracket == "{", F.concat(F.lit("["), body, F.lit("]"))
    )
    envelope_json = F.concat(
        F.lit('{"documents": ['),
        array_json,
        F.lit('], "seal": '),
        body_hash.cast("string"),
        F.lit("}"),
    )

    def unwrap(envelope: Column) -> Column:
        return F.when(
            envelope["misfit"].isNull() & (envelope["seal"] == body_hash),
            envelope["documents"],
        )

    # The declared schema is the fast path. The few bodies that don't match it are reparsed level by level, to tell
    # malformed JSON from valid JSON with a schema mismatch. String values that look like JSON are masked first.
    masked = F.regexp_replace(typed_envelope["misfit"], r'"(?=\s*[\[{])', '"?')
    item_strings = unwrap(
        F.from_json(
            masked, _ENVELOPE_SCHEMA.format(item="string"), _STRICT_JSON_OPTIONS
        )
    )
    reparsed = F.transform(
        item_strings, lambda items: F.transform(items, _parse_malformed_item)
    )
    items = F.get(documents, 0)
    is_single_document = (F.size(documents) == 1) & (
        (opening_bracket == "[") | (F.size(items) == 1)
    )
    return (
        ensure_min_parallelism(responses)
        .withColumn(
            "typed",
            prevent_inlining(
                F.from_json(
                    envelope_json,
                    _ENVELOPE_SCHEMA.format(item=_ITEM_SCHEMA),
                    _STRICT_JSON_OPTIONS,
                )
            ),
        )
        .withColumn(
            "documents",
            prevent_inlining(
                F.when(
                    typed_envelope["misfit"].isNull(), unwrap(typed_envelope)
                ).otherwise(reparsed)
            ),
        )
        .select(
            *RESPONSE_KEY,
            prevent_inlining(F.when(is_single_document, items["hourly"])).alias(
                "blocks"
            ),
        )
        .withColumn("got", _length(F.col("blocks")))
    )


def _parse_malformed_item(text: Column) -> Column:
    entries = F.from_json(text, "struct<hourly: map<string, string>>")["hourly"]
    return F.struct(
        F.transform_values(
            entries, lambda _, entry: F.from_json(entry, "array<string>")
        ).alias("hourly")
    )


def _strip_quotes(block: Column) -> Column:
    return F.transform_values(
        block,
        lambda _, values: F.transform(values, lambda text: F.btrim(text, F.lit('"'))),
    )


def _value_arrays(block: Column) -> Column:
    return F.map_filter(block, lambda name, _: name != "time")


def _cast_item(block: Column) -> Column:
    return F.struct(
        block["time"].alias("times"),
        _value_arrays(block).cast("map<string, array<double>>").alias("series"),
    )


def _ragged_series(block: Column) -> Column:
    return F.map_filter(
        block, lambda _, values: ~_length(values).eqNullSafe(_length(block["time"]))
    )


def _distinct_value_strings(blocks: Column) -> Column:
    return F.array_distinct(
        F.flatten(
            F.transform(
                blocks, lambda block: F.flatten(F.map_values(_value_arrays(block)))
            )
        )
    )


def _has_bad_entry(blocks: Column, value_strings: Column) -> Column:
    """Check for invalid timestamps or values. They repeat across cities and hours, so only distinct ones are tested."""
    times = F.array_distinct(
        F.flatten(F.transform(blocks, lambda block: block["time"]))
    )
    has_invalid_ts = F.exists(times, lambda text: parse_ts(text).isNull())
    has_non_numeric = F.exists(
        value_strings,
        lambda text: ~text.rlike(rf"\A{DECIMAL_PATTERN}\z")
        & ~text.isin(_INFINITY_LITERALS),
    )
    return has_invalid_ts | has_non_numeric


def _length(array: Column) -> Column:
    return F.array_size(array).cast("bigint")
