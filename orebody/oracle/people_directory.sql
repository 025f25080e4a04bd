WITH rows AS (
    SELECT Contact, ASXCode AS directed, CASE WHEN Resigned IS NULL THEN ASXCode END AS board, NULL AS held FROM directors
    UNION ALL
    SELECT Contact, NULL, NULL, ASXCode FROM shareholders
), named AS (
    SELECT lower(trim(regexp_replace(Contact, '[\s\x0b\x{85}\p{Z}]+', ' ', 'g'))) AS person, directed, board, held FROM rows
), people AS (
    SELECT person,
        coalesce(list_sort(list(DISTINCT directed) FILTER (directed IS NOT NULL)), []) AS director_of,
        coalesce(list_sort(list(DISTINCT board) FILTER (board IS NOT NULL)), []) AS current_boards,
        coalesce(list_sort(list(DISTINCT held) FILTER (held IS NOT NULL)), []) AS holder_of
    FROM named WHERE person <> '' GROUP BY person
)
SELECT *, list_sort(list_intersect(current_boards, holder_of)) AS insider_of FROM people
