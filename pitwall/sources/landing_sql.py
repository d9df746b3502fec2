"""DuckDB SQL stating what landing and discovery return for a bucket listing.

``landing_objects`` is the listing (objectKey, sizeBytes) of the source bucket.
"""

from pitwall.specs import RACING_SPECS

_SPEC_NAMES = ", ".join(f"'{n}'" for n in RACING_SPECS)

# One audit row per listed object: its key, its key under raw/, its size.
LANDED_OBJECTS_SQL = """
SELECT objectKey AS source_key, 'raw/' || objectKey AS target_key, sizeBytes AS bytes
FROM landing_objects
"""

# Datasets of the listing: markers and hidden objects skipped, first path
# segment as the entry, the entry up to its first dot as the dataset.
DISCOVERED_DATASETS_SQL = f"""
WITH visible AS (
  SELECT objectKey AS key, regexp_extract(objectKey, '[^/]*$') AS last_segment
  FROM landing_objects
  WHERE NOT ends_with(objectKey, '/')
), entries AS (
  SELECT split_part(key, '/', 1) AS entry FROM visible
  WHERE NOT (starts_with(last_segment, '.') OR starts_with(last_segment, '_'))
)
SELECT split_part(entry, '.', 1) AS dataset,
       count(*) AS files,
       split_part(entry, '.', 1) IN ({_SPEC_NAMES}) AS has_spec,
       count(DISTINCT entry) > 1 AS clash
FROM entries
GROUP BY 1
"""
