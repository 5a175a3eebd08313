-- Every raw line, and whether it holds the claims phrase.
SELECT *,
       coalesce(regexp_matches(regexp_replace(descricao, '[\s\p{Z}\x0B\x85]+', ' ', 'g'),
                               '(?i)despesas com eventos ?/ ?sinistros'), false) AS is_claim
FROM ledger_lines
