-- What the policy fingerprints must show, worked out from the rows themselves.
SELECT quote_policy_number,
    sum(in_qa)::BIGINT AS qa_rows,
    sum(in_dev)::BIGINT AS dev_rows,
    bool_and(in_qa = in_dev) AS is_same
FROM {{row_tally}}
GROUP BY ALL
