-- Every slot of the interview exports, with the number left of its remark once verdict and label are removed.
-- uses: wide_slots
SELECT *, CASE WHEN regexp_full_match(rest, '[-+]?[0-9]+(\.[0-9]+)?') THEN rest::DOUBLE END AS fit
FROM (
    SELECT *, kind != 'application' AS on_site,
           trim(regexp_replace(
               regexp_replace(remark, '- (Great|Poor) Fit', '', 'g'),
               CASE layout WHEN 'panel' THEN '(Preceptor|Leadership|Admin|Residents|MMI 1-2): '
                           ELSE '(Preceptors|Leadership|Admin|Residents|Case - COPD|Case - UTI):' END,
               '', 'g'), ' ') AS rest
    FROM wide_slots
    WHERE layout IN ('panel', 'station')
)
