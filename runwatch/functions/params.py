"""Run parameters: masking of secret-looking keys and canonical JSON text.

Databricks ``job_parameters`` arrive as raw JSON of any shape (object, array
of name/value items, scalar, null or broken text).  They are parsed once as a
VARIANT and flattened with array and map functions, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASK = "***MASKED***"
# Key fragments (matched case-insensitively as substrings) whose values are hidden.
SECRET_KEY_PARTS = ["password", "secret", "token", "api_key", "apikey", "auth", "credential"]
_SECRET_PATTERN = "|".join(SECRET_KEY_PARTS)
# Item fields that may name an array parameter, in order of preference.
NAME_FIELDS = ["name", "key", "parameter_key", "parameterKey"]


def is_secret_key(key: Column) -> Column:
    return F.coalesce(F.lower(key).rlike(_SECRET_PATTERN), F.lit(False))


def mask_value(key: Column, value: Column) -> Column:
    return F.when(is_secret_key(key), F.lit(MASK)).otherwise(value)


def sorted_entries(params: Column) -> Column:
    """Map entries sorted by key: a canonical, comparable form of a map."""
    return F.array_sort(F.map_entries(params))


def masked_json(entries: Column, empty: str) -> Column:
    """Compact JSON object of (key, value) entries, keys in code-point order.

    Values are masked by key; ``empty`` is returned for a NULL or empty list.
    """
    masked = F.transform(
        entries, lambda e: F.struct(e["key"].alias("key"), mask_value(e["key"], e["value"]).alias("value"))
    )
    ordered = F.array_sort(masked)
    return F.when(F.coalesce(F.size(entries), F.lit(0)) <= 0, F.lit(empty)).otherwise(
        F.to_json(F.map_from_entries(ordered))
    )


def adf_parameters_json(params: Column) -> Column:
    """ADF parameter map as canonical masked JSON; '{}' when NULL or empty."""
    return masked_json(F.map_entries(params), "{}")


def _variant_text(v: Column) -> Column:
    # Strings come out unquoted, other values as compact JSON text.
    return F.try_variant_get(v, "$", "string")


def _item_entry(item: Column, i: Column) -> Column:
    fields = F.try_variant_get(item, "$", "map<string,variant>")
    named = F.coalesce(
        *[F.nullif(F.try_variant_get(item, f"$.{name}", "string"), F.lit("")) for name in NAME_FIELDS],
        F.concat(F.lit("param_"), i.cast("string")),
    )
    only_field = F.when(F.size(fields) == 1, _variant_text(F.map_values(fields)[0]))
    value = F.coalesce(
        F.try_variant_get(item, "$.value", "string"),
        F.try_variant_get(item, "$.default", "string"),
        only_field,
    )
    return F.when(
        fields.isNotNull(), F.struct(named.alias("key"), value.alias("value"))
    ).otherwise(
        F.struct(F.concat(F.lit("param_"), i.cast("string")).alias("key"), _variant_text(item).alias("value"))
    )


_ENTRY_TYPE = "array<struct<key:string,value:string>>"


# Spark's JSON readers stop after one value and ignore what follows.  So a text is read as the
# first item of an array, and counts only if the item put after it is found there.
_END = "end_of_text"


def _as_item(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END}":""}}]'))


def _whole_object(text: Column) -> Column:
    """The members of a JSON object; NULL for any other text."""
    items = F.from_json(_as_item(text), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.when((F.size(items) == 2) & F.map_contains_key(F.get(items, F.lit(1)), _END), F.get(items, F.lit(0)))


def _whole_value(items: Column) -> Column:
    """The value of a JSON text, of which ``items`` is the array; NULL for broken text."""
    end = F.try_variant_get(F.get(items, F.lit(1)), f"$.{_END}", "string")
    return F.when((F.size(items) == 2) & end.isNotNull(), F.get(items, F.lit(0)))


def _last_of_each_key(items: Column) -> Column:
    """Entries without those whose key comes again later."""
    return F.filter(
        items,
        lambda e, j: ~F.exists(
            F.slice(items, j + 2, F.greatest(F.size(items) - j - 1, F.lit(0))),
            lambda later: later["key"] == e["key"],
        ),
    )


def with_parameter_entries(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: raw ``job_parameters`` JSON of column ``text`` flattened to
    (key, value) entries, unmasked.

    Object: its members.  Scalar: key 'value'.  Array item i: an object gives
    key = first non-empty of name / key / parameter_key / parameterKey, else
    'param_<i>', and value = value, else default, else the only field; any
    other item gives 'param_<i>'.  A repeated key keeps its last value.
    NULL, JSON null, [], {} and broken text give an empty list.

    The document is parsed once per row: each step is its own projection,
    so Spark keeps the parsed value instead of re-parsing it for every use.
    """
    staged = (
        df.withColumn("_pall", F.try_variant_get(F.try_parse_json(_as_item(F.col(text))), "$", "array<variant>"))
        .withColumn("_pdoc", _whole_value(F.col("_pall")))
        .withColumn("_pobj", F.map_entries(_whole_object(F.col(text))))
        .withColumn("_parr", F.try_variant_get(F.col("_pdoc"), "$", "array<variant>"))
        .withColumn("_pitems", F.coalesce("_pobj", F.transform(F.col("_parr"), _item_entry)))
    )
    items = F.col("_pitems")
    doc = F.col("_pdoc")
    scalar = F.array(F.struct(F.lit("value").alias("key"), _variant_text(doc).alias("value")))
    entries = (
        F.when(items.isNotNull(), _last_of_each_key(items))  # first: an object that repeats a key has no variant form
        .when(doc.isNull() | F.is_variant_null(doc), F.array().cast(_ENTRY_TYPE))
        .otherwise(scalar)
    )
    return staged.withColumn(out, entries.cast(_ENTRY_TYPE)).drop("_pall", "_pdoc", "_pobj", "_parr", "_pitems")


def with_databricks_parameters_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: masked parameters as compact JSON with sorted keys, '' when none."""
    entries = with_parameter_entries(df, text, "_pentries")
    return entries.withColumn(out, masked_json(F.col("_pentries"), "")).drop("_pentries")


def with_secrets_masked(df: DataFrame, text: str, count: str) -> DataFrame:
    """Mask the secrets at the top level of the JSON objects in column ``text``, and add how many as ``count``.

    A secret is a value of any type under a secret-looking key.  Everything
    else in the object keeps its value and type.  Texts without a secret stay
    as they are, to the letter, and so do those that are no JSON object (one
    that repeats a key inside a nested object counts as none).
    """
    def is_open(e: Column) -> Column:
        return is_secret_key(e["key"]) & ~F.try_variant_get(e["value"], "$", "string").eqNullSafe(MASK)

    def masked(e: Column) -> Column:
        return F.struct(e["key"], F.when(is_open(e), F.lit(MASK).cast("variant")).otherwise(e["value"]))

    items = F.from_json(_as_item(F.col(text)), "array<map<string,variant>>", {"allowSingleQuotes": "false"})
    entries = _last_of_each_key(F.map_entries(F.get("_items", F.lit(0))))
    whole = F.map_contains_key(F.get("_items", F.lit(1)), _END)
    return (
        df.withColumn("_items", items).withColumn("_entries", F.when((F.size("_items") == 2) & whole, entries))
        .withColumn(count, F.coalesce(F.size(F.filter("_entries", is_open)), F.lit(0)).cast("long"))
        .withColumn(text, F.when(F.col(count) > 0, F.to_json(F.map_from_entries(F.transform("_entries", masked)))).otherwise(F.col(text)))
        .drop("_items", "_entries")
    )
