WITH split_texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lower_cased_documents
), starts AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        concat_ws(' ', unnest(words), unnest(words[2:]), unnest(words[3:]), '') AS ahead
    FROM split_texts
), phrases (phrase, label) AS (
    VALUES ('cc by ', 'cc-by'), ('general public license ', 'gpl'), ('all rights reserved ', 'reserved')
), places AS (
    SELECT doc_id, count(*) AS n_places, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS listed
    FROM starts JOIN phrases ON starts_with(ahead, phrase)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_places, 0) AS n_base, first_word, last_word,
    coalesce(listed, '') AS base_labels
FROM split_texts LEFT JOIN places USING (doc_id)
