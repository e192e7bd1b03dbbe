SELECT ACCOUNT_ID, side, ts AS TRX_DATETIME, day AS TRX_DATE, TRX_TYPE, amt AS TRX_AMT FROM sides
