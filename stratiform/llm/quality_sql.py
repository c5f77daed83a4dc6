"""DuckDB SQL equivalent of the text counts and threshold checks in ``quality``."""

from stratiform.llm.quality import STOP_WORDS

_STOP_WORD_VARIANTS = sorted(
    {variant for word in STOP_WORDS for variant in (word, word.capitalize())}
)

QUALITY_VERDICTS = rf"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), listed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT row, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS joined
    FROM listed WINDOW onward AS (PARTITION BY row ORDER BY place)
), twins AS (
    SELECT row, place FROM windows WHERE joined IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row, joined) > 1
), repeats AS (
    SELECT row, count(DISTINCT covered) AS n
    FROM (SELECT row, unnest([place, place + 1, place + 2]) AS covered FROM twins) GROUP BY row
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len([word FOR word IN words IF list_contains({_STOP_WORD_VARIANTS}, word)]) AS n_stop_words,
           len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]')]) AS n_bullets,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipses
    FROM parts LEFT JOIN repeats USING (row)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'n_words', NULL),
        if(2 * n_repeat_words > n_words, 'repeat_word_share', NULL),
        if(word_chars NOT BETWEEN 3 * greatest(n_words, 1) AND 12 * n_words, 'mean_word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols_per_word', NULL),
        if(2 * n_capitals > word_chars, 'capital_share', NULL),
        if(25 * n_stop_words < greatest(n_words, 1), 'stop_word_share', NULL),
        if(10 * n_dup_lines > 4 * n_lines, 'dup_line_share', NULL),
        if(10 * n_bullets > 9 * n_lines, 'bullet_line_share', NULL),
        if(10 * n_ellipses > 3 * n_lines, 'ellipsis_line_share', NULL)) AS failed
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, failed = '' AS kept, failed
FROM judged
"""
