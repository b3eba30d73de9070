-- uses: colony_survey_means
SELECT state, ansi, state_code, mean_pct
FROM colony_survey_means
WHERE year = 2018 AND affected_by = 'Varroa_mites'
