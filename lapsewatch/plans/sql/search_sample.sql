SELECT ACCOUNT_ID, sample_pos FROM (
  SELECT ACCOUNT_ID, row_number() OVER (ORDER BY md5('42:' || ACCOUNT_ID), ACCOUNT_ID) - 1 AS sample_pos FROM labels
) WHERE sample_pos < 120000
