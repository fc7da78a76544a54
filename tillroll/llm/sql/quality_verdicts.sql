WITH split AS (
    SELECT doc_id, source AS host,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start, unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM split
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words, length(array_to_string(words || [''], '')) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
           n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 25 * n_words AS rule_failed
    FROM split LEFT JOIN repeats USING (doc_id)
),
hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count_if(rule_failed)::DOUBLE AS failures FROM measured WHERE host IS NOT NULL GROUP BY host
),
prior AS (
    SELECT sum(failures) / sum(n) AS mean,
           sum(failures * failures / n) - sum(n) * mean * mean - mean * (1 - mean) * (count(*) - 1) AS excess,
           mean * (1 - mean) * (sum(n) - sum(n * n) / sum(n) - (count(*) - 1)) AS greatest_excess,
           greatest(2, least(avg(n), CASE WHEN count(*) > 1 AND excess > 0 THEN round(greatest_excess / excess - 1, 6) END)) AS strength
    FROM hosts
),
rates AS (
    SELECT host, (failures + mean * strength) / (n + strength) AS host_failure_rate FROM hosts, prior
)
SELECT *, coalesce(host_failure_rate > 0.5, false) AS host_blocked, NOT rule_failed AND NOT host_blocked AS kept
FROM measured LEFT JOIN rates USING (host)
