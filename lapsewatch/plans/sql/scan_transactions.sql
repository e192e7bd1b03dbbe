SELECT SRC_ACCOUNT, DST_ACCOUNT, ts AS TRX_DATETIME, TRX_TYPE, amt AS TRX_AMT FROM trx WHERE ts IS NOT NULL
