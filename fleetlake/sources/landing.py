"""Parsing raw landing files into GPS records.

A landing file is one row ``(source_file, landed_at, payload)``. The payload is
normally a JSON array of ping objects; JSON Lines (one object per line) is also
accepted. Anything else is a corrupt file and yields no records. Parsing uses
Spark's VARIANT type, so value kinds survive: a coordinate sent as a string or a
boolean becomes NULL instead of being coerced, and integers become doubles.
Everything is row-local (no shuffle); the file is the unit of work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from fleetlake.schemas import PING_FIELDS

NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")
UNPARSEABLE = "UNPARSEABLE"
EMPTY = "EMPTY"
BLANKS = " \t\r\n"


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def with_parsed_payload(files: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_objects`` (array of VARIANT objects), ``_parsed`` and ``payload_chars``.

    An array payload must be one complete array, with nothing but white space around
    it; a JSON Lines payload must have every non-blank line parse as an object. A
    payload that parses but holds no objects (``[]``) is parsed with zero objects.
    Elements are parsed one by one, so the size limit of a VARIANT value applies to a
    single object and not to the file. Files that were parsed before pass unchanged.
    """
    if "_objects" in files.columns:
        return files
    p = F.btrim(F.col(payload), F.lit(BLANKS))
    is_array = p.startswith("[")
    # As a field of an object, an array must be followed by the end of the object.
    elements = F.from_json(F.concat(F.lit('{"a":'), p, F.lit("}")), "a array<variant>")["a"]
    lines = F.filter(F.transform(F.split(p, "\n"), lambda line: F.btrim(line, F.lit(BLANKS))),
                     lambda line: line != "")
    values = F.when(is_array, elements).otherwise(F.transform(lines, lambda line: F.try_parse_json(line)))

    def is_object(value: Column) -> Column:
        return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))

    parsed = files.withColumn("_values", values).withColumn(
        "_parsed", F.coalesce(F.col("_values").isNotNull() & (is_array | F.forall("_values", is_object)),
                              F.lit(False)))
    objects = F.when(F.col("_parsed"), F.filter("_values", is_object))
    return (parsed.withColumn("_objects", F.coalesce(objects, F.array().cast("array<variant>")))
            .withColumn("payload_chars", F.length(payload).cast("long")).drop("_values"))


def record_fields(obj: Column, schema: StructType = PING_FIELDS) -> list[Column]:
    """Typed columns of one VARIANT object under the pinned record ``schema``.

    String fields take any value as text; numeric fields accept only JSON
    numbers (integers are widened), boolean fields only booleans; any other kind
    gives NULL. Missing keys give NULL and keys outside the schema are dropped.
    """
    cols = []
    for field in schema.fields:
        name, dtype = field.name, field.dataType
        path = f"$.{name}"
        if isinstance(dtype, StringType):
            cols.append(F.try_variant_get(obj, path, "string").alias(name))
            continue
        kind = F.schema_of_variant(F.try_variant_get(obj, path, "variant"))
        if isinstance(dtype, BooleanType):
            ok = kind == "BOOLEAN"
        else:
            ok = _any([kind.startswith(n) for n in NUMERIC_KINDS])
        cols.append(F.when(ok, F.try_variant_get(obj, path, dtype.simpleString())).alias(name))
    return cols


def landing_records(files: DataFrame, clock: Column | None = None,
                    schema: StructType = PING_FIELDS) -> DataFrame:
    """One raw record per ping object of each parseable landing file.

    Columns: event_id, truck_id, event_ts (text), lat, lon, speed_kmh, source_file,
    landed_at, ingest_ts. Copies stay copies; nothing is validated here.
    """
    clock = clock if clock is not None else F.current_timestamp()
    parsed = with_parsed_payload(files)
    obj = parsed.select("source_file", "landed_at", F.explode("_objects").alias("_o"))
    fields = obj.select("source_file", "landed_at", *record_fields(F.col("_o"), schema))
    return fields.select("event_id", "truck_id", "event_ts", "lat", "lon", "speed_kmh",
                         "source_file", "landed_at", clock.alias("ingest_ts"))


def file_outcomes(files: DataFrame) -> DataFrame:
    """Per landing file: records yielded, whether it parsed, and a reason when it
    yields nothing (UNPARSEABLE or EMPTY)."""
    parsed = with_parsed_payload(files)
    n = F.size("_objects").cast("long")
    return parsed.select(
        "source_file", "landed_at", n.alias("records"), (~F.col("_parsed")).alias("corrupt"),
        F.when(~F.col("_parsed"), F.lit(UNPARSEABLE)).when(n == 0, F.lit(EMPTY)).alias("reason"),
        "payload_chars")


def corrupt_files(files: DataFrame) -> DataFrame:
    """Landing files that yield no records, with the reason."""
    return file_outcomes(files).filter(F.col("reason").isNotNull()) \
        .select("source_file", "landed_at", "reason", "payload_chars")


def object_texts(files: DataFrame) -> DataFrame:
    """Raw JSON text of every record object (``source_file``, ``landed_at``, ``_text``).

    Array elements are re-split as text so that number tokens keep their form
    (``1.0`` stays fractional), which schema inference needs.
    """
    parsed = with_parsed_payload(files).filter("_parsed")
    p = F.btrim(F.col("payload"), F.lit(BLANKS))
    elems = F.when(p.startswith("["), F.from_json(p, "array<string>")) \
        .otherwise(F.filter(F.split(p, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
    return parsed.select("source_file", "landed_at", F.explode(elems).alias("_text")) \
        .filter(F.coalesce(F.schema_of_variant(F.try_parse_json("_text")).startswith("OBJECT"),
                           F.lit(False)))


def infer_record_schema(files: DataFrame) -> DataFrame:
    """Field name, inferred type and presence counts over all record objects.

    Type rule: bigint when every non-NULL value is an integer number; double when
    all are numbers and one has a fraction or exponent; boolean when all are
    booleans; otherwise (strings, mixed kinds, only NULLs) string.
    """
    texts = object_texts(files)
    pairs = texts.select(
        F.explode(F.try_variant_get(F.try_parse_json("_text"), "$", "map<string,variant>"))
        .alias("field_name", "_v"),
        F.from_json("_text", "map<string,string>").alias("_m"))
    kind = F.schema_of_variant("_v")
    raw = F.col("_m")[F.col("field_name")]
    is_num = _any([kind.startswith(n) for n in NUMERIC_KINDS])
    is_frac = is_num & (raw.contains(".") | raw.contains("e") | raw.contains("E"))
    labelled = pairs.select(
        "field_name",
        (kind == "VOID").alias("_null"),
        F.when(kind == "VOID", None).when(is_frac, "double").when(is_num, "bigint")
        .when(kind == "BOOLEAN", "boolean").otherwise("other").alias("_k"))
    agg = labelled.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("present_count"),
        F.count_if("_null").alias("null_count"),
        F.count_if(F.col("_k") == "bigint").alias("_bigint"),
        F.count_if(F.col("_k") == "double").alias("_double"),
        F.count_if(F.col("_k") == "boolean").alias("_boolean"),
        F.count_if(F.col("_k") == "other").alias("_other"))
    nonnull = F.col("present_count") - F.col("null_count")
    ftype = (F.when(nonnull == 0, "string")
             .when(F.col("_other") > 0, "string")
             .when(F.col("_boolean") == nonnull, "boolean")
             .when(F.col("_boolean") > 0, "string")
             .when(F.col("_double") > 0, "double")
             .otherwise("bigint"))
    return agg.select("field_name", ftype.alias("field_type"), "present_count", "null_count")


def schema_from_inference(inferred_rows) -> str:
    """DDL string for the pinned record schema from collected inference rows."""
    return ", ".join(f"`{r['field_name']}` {r['field_type']}" for r in
                     sorted(inferred_rows, key=lambda r: r["field_name"]))
