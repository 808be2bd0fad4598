"""DuckDB SQL that computes mix sizes and targets with round-robin source weights of 5, 2 and 1."""

# Each candidate level (words per unit of weight for the uncapped sources) assumes that some number
# of sources are capped. No candidate exceeds the true level, so the maximum is the correct one.
SOURCE_TARGETS = r"""
    WITH sized AS (
        SELECT doc_id, source,
               len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
        FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
        FROM sized GROUP BY source),
    levels AS (
        SELECT (3 * sum(source_size) OVER uncapped - 2 * sum(source_size) OVER ())
               / sum(weight) OVER uncapped AS level
        FROM sources
        WINDOW uncapped AS (ORDER BY source_size / weight DESC))
    SELECT doc_id, size, source_size,
           least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""
