-- The counts that the quality rules take of each document.
WITH texts AS (SELECT DISTINCT coalesce(text, '') AS body FROM documents),
split AS (
    SELECT row_number() OVER (ORDER BY body) AS number, body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
),
words AS (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
triples AS (
    SELECT number, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM words WINDOW onward AS (PARTITION BY number ORDER BY place)
),
repeated AS (FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY number, triple) > 1),
covered AS (SELECT number, count(DISTINCT place + step) AS total FROM repeated, range(3) steps(step) GROUP BY number)
SELECT doc_id,
    len(split.words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.total, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM documents
JOIN split ON body = coalesce(text, '')
LEFT JOIN covered USING (number)
