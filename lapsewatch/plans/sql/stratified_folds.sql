SELECT ACCOUNT_ID, EVENT_FLAG, CAST((row_number() OVER (PARTITION BY EVENT_FLAG ORDER BY md5('42:' || ACCOUNT_ID), ACCOUNT_ID) - 1) % 5 AS INTEGER) AS fold FROM labels
