SELECT ACCOUNT_ID, bool_or(t) AS in_train, bool_or(s) AS in_scoring FROM (
  SELECT ACCOUNT_ID, true AS t, false AS s FROM train_labels
  UNION ALL SELECT ACCOUNT_ID, false, true FROM scoring_accounts
) GROUP BY ACCOUNT_ID
