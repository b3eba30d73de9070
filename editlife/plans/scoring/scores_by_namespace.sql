-- uses: namespace_lives
SELECT ns, contributor, ns_name, sum(life)::BIGINT AS score_sum, avg(life) AS score_avg, count(life) AS score_count
FROM namespace_lives
LEFT JOIN site_namespaces USING (ns)
GROUP BY ns, contributor, ns_name
