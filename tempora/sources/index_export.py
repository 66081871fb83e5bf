"""Search-index exports: JSON Lines documents typed by their index mapping.

An export holds one document per line, ``{"_id", "_index", "_source"}``, in
nested folders.  An index mapping ``{"properties": {field: {"type": t}}}``
gives the table schema; it is never inferred from the data.

Lines are parsed once into Spark's VARIANT type.  The kind of each mapped
field is checked with ``schema_of_variant`` and typed values are extracted
with ``try_variant_get``, all inside the JVM; only the requested fields are
extracted.  Mappings are small, fixed metadata (one per index), so the
driver turns them into a schema; documents never pass through the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Mapping types and the Spark types they become.
MAPPING_TYPES: dict[str, T.DataType] = {
    "keyword": T.StringType(),
    "text": T.StringType(),
    "long": T.LongType(),
    "integer": T.IntegerType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "date": T.TimestampType(),
}

STATUS_OK = "ok"
STATUS_BAD_JSON = "bad_json"
STATUS_NO_MAPPING = "no_mapping"
STATUS_TYPE_MISMATCH = "type_mismatch"


def mapping_schema(mapping: str | dict) -> T.StructType:
    """Schema of a mapping, fields in mapping order; nested ``properties`` become structs."""
    doc = json.loads(mapping) if isinstance(mapping, str) else mapping
    if doc is None:
        raise ValueError("mapping is missing")
    fields = []
    for name, spec in (doc.get("properties") or {}).items():
        if "properties" in spec:
            fields.append(T.StructField(name, mapping_schema(spec)))
        else:
            kind = spec.get("type")
            if kind not in MAPPING_TYPES:
                raise ValueError(f"field {name!r} has unsupported mapping type {kind!r}")
            fields.append(T.StructField(name, MAPPING_TYPES[kind]))
    return T.StructType(fields)


MAPPING_FIELDS_TYPE = T.ArrayType(T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("spark_type", T.StringType()),
    T.StructField("pos", T.IntegerType()),
]))


@F.pandas_udf(MAPPING_FIELDS_TYPE)
def mapping_fields(mappings: pd.Series) -> pd.Series:
    """Per mapping: its top-level fields with their Spark DDL type and position."""
    def one(mapping):
        if mapping is None:
            return []
        schema = mapping_schema(mapping)
        return [{"field": f.name, "spark_type": f.dataType.simpleString(), "pos": i}
                for i, f in enumerate(schema.fields)]
    return mappings.map(one)


def load_mappings(mappings: DataFrame, indices: Iterable[str] | None = None) -> dict[str, T.StructType]:
    """Schemas of the named indices (or all), collected from the small mapping table."""
    rows = mappings.select("index_name", "mapping")
    if indices is not None:
        rows = rows.where(F.col("index_name").isin(list(indices)))
    return {r["index_name"]: mapping_schema(r["mapping"]) for r in rows.collect()}


def _path(*names: str) -> str:
    return "$" + "".join(f"['{n}']" for n in names)


def _kind(v: Column, *names: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, _path(*names), "variant"))


def _field_ok(v: Column, names: tuple[str, ...], dtype: T.DataType) -> Column:
    """True when the value at ``names`` is missing, null or of the mapped kind."""
    kind = _kind(v, *names)
    absent = kind.isNull() | (kind == "VOID")
    if isinstance(dtype, T.StructType):
        inner = [_field_ok(v, (*names, f.name), f.dataType) for f in dtype.fields]
        ok = kind.startswith("OBJECT")
        for cond in inner:
            ok = ok & cond
        return absent | ok
    if isinstance(dtype, T.StringType):
        ok = kind == "STRING"
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        integral = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
        ok = integral & F.try_variant_get(v, _path(*names), dtype.simpleString()).isNotNull()
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        ok = (kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
              | kind.startswith("DECIMAL"))
    elif isinstance(dtype, T.BooleanType):
        ok = kind == "BOOLEAN"
    elif isinstance(dtype, T.TimestampType):
        ok = (kind == "STRING") & iso_timestamp(
            F.try_variant_get(v, _path(*names), "string")).isNotNull()
    else:
        raise ValueError(f"no kind check for {dtype}")
    return absent | ok


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 date or date-time (``T`` separator, optional fraction and zone) in UTC."""
    iso = text.rlike(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$")
    return F.when(iso, F.try_to_timestamp(text))


def parsed_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_doc`` (the line as VARIANT, null when it isn't one JSON value) and ``index_name``.

    The parser ignores what follows the first value.  So the line is parsed as
    the first element of an array whose second and last element is its own hash.
    ``explode`` keeps Catalyst from repeating the parse wherever ``_doc`` is used.
    """
    mark = F.md5(F.col(line))
    framed = F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit(',"'), mark, F.lit('"]')))
    whole = (F.try_variant_get("_framed", "$[1]", "string") == mark) & F.try_variant_get("_framed", "$[2]", "variant").isNull()
    return (lines.select("*", F.explode(F.array(framed)).alias("_framed"))
            .withColumn("_doc", F.when(whole, F.try_variant_get("_framed", "$[0]", "variant"))).drop("_framed")
            .withColumn("index_name", F.try_variant_get(F.col("_doc"), "$['_index']", "string")))


def _well_formed(v: Column) -> Column:
    return (v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
            & F.try_variant_get(v, "$['_id']", "string").isNotNull()
            & F.coalesce(_kind(v, "_source").startswith("OBJECT"), F.lit(False)))


def validation_status(schemas: dict[str, T.StructType]) -> Column:
    """Status of a parsed line (``_doc``, ``index_name``) against the mappings."""
    v = F.col("_doc")
    status = F.when(~F.coalesce(_well_formed(v), F.lit(False)), F.lit(STATUS_BAD_JSON))
    for index, schema in schemas.items():
        ok = F.lit(True)
        for f in schema.fields:
            ok = ok & _field_ok(v, ("_source", f.name), f.dataType)
        status = status.when(F.col("index_name") == index,
                             F.when(ok, F.lit(STATUS_OK)).otherwise(F.lit(STATUS_TYPE_MISMATCH)))
    return status.otherwise(F.lit(STATUS_NO_MAPPING))


def validate_lines(lines: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """Each line with ``index_name`` (null when not a JSON object) and its status."""
    parsed = parsed_lines(lines)
    index_name = F.when(F.col("_doc").isNotNull() & F.schema_of_variant("_doc").startswith("OBJECT"),
                        F.col("index_name"))
    return (parsed.withColumn("status", validation_status(schemas))
            .withColumn("index_name", index_name))


def count_fields(lines: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """How the documents of each mapped index fill each top-level field that occurs in one.

    Every field of ``_source`` counts once a document: as ``wrong_type`` if the mapping names it and its value or one
    nested in it is of another kind, as ``nulls``, or as ``filled``.  ``documents`` counts each document at
    its first field only, or at a null field if it has none, so it adds up to the index's documents.
    """
    documents = parsed_lines(lines).where(F.coalesce(_well_formed(F.col("_doc")), F.lit(False)) & F.col("index_name").isin(list(schemas)))
    fields = documents.select("index_name", F.posexplode_outer(F.try_variant_get("_doc", "$['_source']", "map<string,variant>"))
                              .alias("place", "field", "value"))
    kinds: dict[T.DataType, list[str]] = {}
    for index, schema in schemas.items():
        for f in schema.fields:
            kinds.setdefault(f.dataType, []).append(f"{index}\n{f.name}")
    name = F.concat("index_name", F.lit("\n"), "field")
    wrong = F.lit(False)
    for kind, names in kinds.items():
        wrong = F.when(name.isin(names), ~_field_ok(F.col("value"), (), kind)).otherwise(wrong)
    null = F.schema_of_variant("value") == "VOID"
    return (fields.withColumn("wrong", wrong).groupBy("index_name", "field").agg(
        F.count_if(F.coalesce(F.col("place"), F.lit(0)) == 0).alias("documents"),
        F.count_if(~null & ~F.col("wrong")).alias("filled"), F.count_if(null).alias("nulls"), F.count_if(~null & F.col("wrong")).alias("wrong_type")))


def typed_documents(valid: DataFrame, schema: T.StructType,
                    fields: list[str] | None = None) -> DataFrame:
    """``_id`` plus the mapped fields of ``_source`` (all, or only ``fields``), typed.

    ``valid`` carries the ``_doc`` VARIANT column.  A missing or null field is
    null; fields absent from the mapping are never read.
    """
    names = schema.fieldNames()
    chosen = list(fields) if fields else names
    for name in chosen:
        if name not in names:
            raise ValueError(f"unknown field {name!r}; the mapping has {names}")
    by_name = {f.name: f.dataType for f in schema.fields}
    cols = [F.try_variant_get("_doc", "$['_id']", "string").alias("_id")]
    for name in chosen:
        dtype = by_name[name]
        if isinstance(dtype, T.TimestampType):
            value = iso_timestamp(F.try_variant_get("_doc", _path("_source", name), "string"))
        else:
            value = F.try_variant_get("_doc", _path("_source", name), dtype.simpleString())
        cols.append(value.alias(name))
    return valid.select(*cols)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON Lines export files, recursing into sub-folders.

    Returns ``(file_path, line)``; lines are kept as text so a bad line is
    classified rather than silently dropped by the JSON reader.
    """
    if not path:
        raise ValueError("export path must not be empty")
    return (spark.read.option("recursiveFileLookup", "true").text(path)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")))
