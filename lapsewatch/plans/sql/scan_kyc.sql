SELECT ACCOUNT_ID, ACCOUNT_TYPE, ACCOUNT_OPEN_DATE, GENDER, REGION FROM profiles
