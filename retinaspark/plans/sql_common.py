"""Shared building blocks of the SQL statements (DuckDB dialect) that state what jobs return; the tests compare both.

Tables are registered as views under their own names. These fragments state
the row-level rules in SQL: manifest line parsing, file keys, first labels
and the seeded hash.
"""

#: Manifest lines typed: folder, key (trimmed name up to the first '.'), lenient label.
LINES_CTE = r"""
lines AS (
  SELECT seq, manifest, file_name, level,
         regexp_replace(manifest, '/[^/]*$', '') AS folder,
         split_part(regexp_replace(file_name, '^\s+|\s+$', '', 'g'), '.', 1) AS key,
         CASE WHEN regexp_full_match(regexp_replace(level, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(level, '^\s+|\s+$', '', 'g') AS INTEGER) END AS label
  FROM grade_manifest),
valid AS (SELECT * FROM lines WHERE file_name IS NOT NULL AND label BETWEEN 0 AND 4),
firsts AS (SELECT manifest, folder, key, arg_min(label, seq) AS label, MIN(seq) AS seq
           FROM valid GROUP BY manifest, folder, key)"""

#: Image listing with folder and id (base name up to the first '.').
IMAGES_CTE = r"""
imgs AS (
  SELECT path, image.height AS height, image.width AS width, image.nChannels AS nChannels,
         image.data AS data,
         regexp_replace(path, '/[^/]*$', '') AS folder,
         split_part(regexp_replace(path, '^.*/', ''), '.', 1) AS image_id,
         regexp_extract(path, '([^/]+/[^/]+)/[^/]*$', 1) AS class_folder
  FROM fundus_images)"""

#: Decodable images labelled by their manifest's first usable line naming them.
LABELLED_CTE = r"""
labelled AS (
  SELECT i.path, i.image_id, f.label, f.seq
  FROM imgs i JOIN firsts f ON i.folder = f.folder AND i.image_id = f.key
  WHERE i.height > 0)"""


def seeded_hash_sql(seed: str, value: str) -> str:
    """h(seed, value) in SQL: first eight hex digits of md5(seed || ':' || value) over 2^32."""
    return (f"(CAST(('0x' || substr(md5(CAST({seed} AS VARCHAR) || ':' || CAST({value} AS VARCHAR)), 1, 8))"
            f" AS BIGINT) / 4294967296.0)")


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
