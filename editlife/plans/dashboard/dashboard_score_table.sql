-- uses: score_contributors
SELECT row_number() OVER (ORDER BY contributor DESC NULLS LAST, is_registered DESC) AS row_no, *
FROM score_contributors
