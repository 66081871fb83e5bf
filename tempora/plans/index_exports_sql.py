"""Checking SQL (DuckDB dialect) for the index-export jobs.

Mappings are read from the ``index_mappings`` view; nested ``properties``
are supported one level deep, which is what these checks need.
"""

# Spark DDL name of each leaf mapping type.
_LEAF_TYPE = """CASE {t} WHEN 'keyword' THEN 'string' WHEN 'text' THEN 'string'
    WHEN 'long' THEN 'bigint' WHEN 'integer' THEN 'int' WHEN 'double' THEN 'double'
    WHEN 'float' THEN 'float' WHEN 'boolean' THEN 'boolean' WHEN 'date' THEN 'timestamp' END"""

INDEX_MAPPING_SCHEMA_SQL = """
WITH m AS (
  SELECT index_name, json_extract(mapping::JSON, '$.properties') AS p FROM index_mappings
), f AS (
  SELECT index_name, p, unnest(json_keys(p)) AS field,
         (generate_subscripts(json_keys(p), 1) - 1)::INTEGER AS pos
  FROM m WHERE p IS NOT NULL
), typed AS (
  SELECT index_name, field, pos, json_extract(p, '$."' || field || '"') AS spec FROM f
)
SELECT index_name, field,
  CASE WHEN json_extract(spec, '$.properties') IS NOT NULL THEN
    'struct<' || array_to_string(list_transform(json_keys(json_extract(spec, '$.properties')),
        lambda x: x || ':' || """ + _LEAF_TYPE.format(
    t="json_extract_string(spec, '$.properties.\"' || x || '\".type')") + """), ',') || '>'
  ELSE """ + _LEAF_TYPE.format(t="json_extract_string(spec, '$.type')") + """ END AS spark_type,
  pos
FROM typed
"""

# One row per (line, mapped leaf) with the JSON kind found, then a status per line.
_VALIDATED = r"""
WITH docs AS (
  SELECT file_path, line_no, line, try_cast(line AS JSON) AS d FROM export_lines
), shaped AS (
  SELECT *,
         CASE WHEN json_type(d) = 'OBJECT' THEN json_extract_string(d, '$._index') END AS index_name,
         (d IS NOT NULL AND json_type(d) = 'OBJECT' AND json_extract_string(d, '$._id') IS NOT NULL
          AND coalesce(json_type(d, '$._source') = 'OBJECT', false)) AS well_formed
  FROM docs
), top_fields AS (
  SELECT index_name, unnest(json_keys(json_extract(mapping::JSON, '$.properties'))) AS field,
         json_extract(mapping::JSON, '$.properties') AS props
  FROM index_mappings
), leaves AS (
  SELECT index_name, field AS top, NULL AS sub, json_extract_string(props, '$."' || field || '".type') AS t
  FROM top_fields WHERE json_extract(props, '$."' || field || '".properties') IS NULL
  UNION ALL
  SELECT index_name, field, unnest(json_keys(json_extract(props, '$."' || field || '".properties'))), NULL
  FROM top_fields WHERE json_extract(props, '$."' || field || '".properties') IS NOT NULL
), leaves_typed AS (
  SELECT l.index_name, l.top, l.sub,
         coalesce(l.t, json_extract_string(t.props,
           '$."' || l.top || '".properties."' || l.sub || '".type')) AS t
  FROM leaves l JOIN top_fields t ON t.index_name = l.index_name AND t.field = l.top
), checks AS (
  SELECT s.file_path, s.line_no, lt.top,
         json_type(s.d, '$._source."' || lt.top || '"') AS top_kind,
         CASE WHEN lt.sub IS NOT NULL
              THEN json_type(s.d, '$._source."' || lt.top || '"."' || lt.sub || '"') END AS sub_kind,
         lt.sub IS NOT NULL AS nested,
         lt.t,
         CASE WHEN lt.sub IS NULL THEN json_extract_string(s.d, '$._source."' || lt.top || '"')
              ELSE json_extract_string(s.d, '$._source."' || lt.top || '"."' || lt.sub || '"') END AS val
  FROM shaped s JOIN leaves_typed lt ON lt.index_name = s.index_name
  WHERE s.well_formed
), judged AS (
  SELECT file_path, line_no, top,
    CASE
      WHEN top_kind IS NULL OR top_kind = 'NULL' THEN true
      WHEN nested AND top_kind <> 'OBJECT' THEN false
      WHEN nested AND (sub_kind IS NULL OR sub_kind = 'NULL') THEN true
      ELSE CASE t
        WHEN 'keyword' THEN coalesce(sub_kind, top_kind) = 'VARCHAR'
        WHEN 'text' THEN coalesce(sub_kind, top_kind) = 'VARCHAR'
        WHEN 'long' THEN coalesce(sub_kind, top_kind) IN ('BIGINT', 'UBIGINT')
        WHEN 'integer' THEN coalesce(sub_kind, top_kind) IN ('BIGINT', 'UBIGINT')
                            AND try_cast(val AS INTEGER) IS NOT NULL
        WHEN 'double' THEN coalesce(sub_kind, top_kind) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'float' THEN coalesce(sub_kind, top_kind) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'boolean' THEN coalesce(sub_kind, top_kind) = 'BOOLEAN'
        WHEN 'date' THEN coalesce(sub_kind, top_kind) = 'VARCHAR'
             AND regexp_full_match(val,
               '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?')
             AND try_cast(val AS TIMESTAMPTZ) IS NOT NULL
      END
    END AS ok
  FROM checks
), mismatched AS (
  SELECT file_path, line_no, bool_and(ok) AS all_ok FROM judged GROUP BY file_path, line_no
), validated AS (
  SELECT s.file_path, s.line_no, s.d, s.index_name,
         CASE WHEN NOT s.well_formed THEN 'bad_json'
              WHEN s.index_name IS NULL
                   OR s.index_name NOT IN (SELECT index_name FROM index_mappings) THEN 'no_mapping'
              WHEN NOT coalesce(m.all_ok, true) THEN 'type_mismatch'
              ELSE 'ok' END AS status
  FROM shaped s LEFT JOIN mismatched m USING (file_path, line_no)
)
"""

INDEX_EXPORT_VALIDATION_SQL = _VALIDATED + """
SELECT file_path, line_no, index_name, status FROM validated
"""

INDEX_EXPORT_SCAN_SQL = _VALIDATED + """
SELECT json_extract_string(d, '$._id') AS _id,
       json_extract_string(d, '$._source.uuid') AS uuid,
       CAST(CAST(json_extract_string(d, '$._source.time') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
           AS time,
       json_extract_string(d, '$._source.type') AS type,
       json_extract_string(d, '$._source.content') AS content,
       CAST(json_extract_string(d, '$._source.bytes') AS BIGINT) AS bytes,
       CASE WHEN json_type(d, '$._source.host') = 'OBJECT' THEN
         struct_pack(name := json_extract_string(d, '$._source.host.name'),
                     zone := json_extract_string(d, '$._source.host.zone')) END AS host
FROM validated
WHERE status = 'ok' AND starts_with(file_path, 'exports/weblog_detail/')
"""

INDEX_EXPORT_SQL_JOB_SQL = _VALIDATED + """
SELECT CAST(CAST(json_extract_string(d, '$._source.time') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
           AS time,
       CAST(json_extract_string(d, '$._source.interval') AS BIGINT) AS interval,
       CAST(json_extract_string(d, '$._source.count') AS BIGINT) AS count
FROM validated
WHERE status = 'ok' AND starts_with(file_path, 'exports/weblog_metrics/')
"""

EXPORT_FIELD_AUDIT_SQL = _VALIDATED + """
, documents AS (
  SELECT * FROM validated WHERE status IN ('ok', 'type_mismatch')
), present AS (
  SELECT index_name, file_path, line_no, d, unnest(json_keys(d, '$._source')) AS field FROM documents
), wrong AS (
  SELECT file_path, line_no, top AS field, NOT bool_and(ok) AS wrong FROM judged GROUP BY ALL
), counted AS (
  SELECT index_name, field, count(*) FILTER (json_type(d, '$._source."' || field || '"') = 'NULL') AS nulls,
         count(*) FILTER (wrong) AS wrong_type, count(*) AS present
  FROM present LEFT JOIN wrong USING (file_path, line_no, field) GROUP BY ALL
), totals AS (
  SELECT index_name, count(*) AS n FROM documents GROUP BY index_name
)
SELECT index_name, field, t.field IS NOT NULL AS mapped, coalesce(present - nulls - wrong_type, 0) AS filled,
       coalesce(nulls, 0) AS nulls, coalesce(n, 0) - coalesce(present, 0) AS missing, coalesce(wrong_type, 0) AS wrong_type
FROM counted FULL JOIN top_fields t USING (index_name, field) LEFT JOIN totals USING (index_name)
"""
