SELECT p.ACCOUNT_ID, a.attribute,
  coalesce(CASE a.attribute WHEN 'ACCOUNT_TYPE' THEN k.ACCOUNT_TYPE WHEN 'GENDER' THEN k.GENDER ELSE k.REGION END, 'missing') AS value
FROM pop p CROSS JOIN (VALUES ('ACCOUNT_TYPE'), ('GENDER'), ('REGION')) a(attribute)
LEFT JOIN profiles k USING (ACCOUNT_ID)
