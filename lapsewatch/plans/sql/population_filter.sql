SELECT 'transfers' AS source, side, ACCOUNT_ID, count(*) AS n FROM (
  SELECT SRC_ACCOUNT AS ACCOUNT_ID, 'out' AS side FROM transfers UNION ALL SELECT DST_ACCOUNT, 'in' FROM transfers
) WHERE ACCOUNT_ID IN (SELECT ACCOUNT_ID FROM pop) GROUP BY side, ACCOUNT_ID
UNION ALL
SELECT 'dayend_balance', 'balance', ACCOUNT_ID, count(*) FROM dayend_balance
WHERE ACCOUNT_ID IN (SELECT ACCOUNT_ID FROM pop) GROUP BY ACCOUNT_ID
