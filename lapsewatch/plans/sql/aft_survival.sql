SELECT ACCOUNT_ID, split, fold,
  (CASE WHEN ((-risk - ln(30)) / 1.2) >= 0 THEN 1 - (exp(-0.5 * ((-risk - ln(30)) / 1.2) * ((-risk - ln(30)) / 1.2)) / sqrt(2 * pi()) * ((1.0 / (1.0 + 0.2316419 * abs((-risk - ln(30)) / 1.2))) * (0.319381530 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(30)) / 1.2))) * (-0.356563782 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(30)) / 1.2))) * (1.781477937 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(30)) / 1.2))) * (-1.821255978 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(30)) / 1.2))) * 1.330274429)))))) ELSE (exp(-0.5 * ((-risk - ln(30)) / 1.2) * ((-risk - ln(30)) / 1.2)) / sqrt(2 * pi()) * ((1.0 / (1.0 + 0.2316419 * abs((-risk - ln(30)) / 1.2))) * (0.319381530 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(30)) / 1.2))) * (-0.356563782 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(30)) / 1.2))) * (1.781477937 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(30)) / 1.2))) * (-1.821255978 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(30)) / 1.2))) * 1.330274429)))))) END) AS surv_30,
  (CASE WHEN ((-risk - ln(60)) / 1.2) >= 0 THEN 1 - (exp(-0.5 * ((-risk - ln(60)) / 1.2) * ((-risk - ln(60)) / 1.2)) / sqrt(2 * pi()) * ((1.0 / (1.0 + 0.2316419 * abs((-risk - ln(60)) / 1.2))) * (0.319381530 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(60)) / 1.2))) * (-0.356563782 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(60)) / 1.2))) * (1.781477937 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(60)) / 1.2))) * (-1.821255978 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(60)) / 1.2))) * 1.330274429)))))) ELSE (exp(-0.5 * ((-risk - ln(60)) / 1.2) * ((-risk - ln(60)) / 1.2)) / sqrt(2 * pi()) * ((1.0 / (1.0 + 0.2316419 * abs((-risk - ln(60)) / 1.2))) * (0.319381530 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(60)) / 1.2))) * (-0.356563782 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(60)) / 1.2))) * (1.781477937 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(60)) / 1.2))) * (-1.821255978 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(60)) / 1.2))) * 1.330274429)))))) END) AS surv_60,
  (CASE WHEN ((-risk - ln(90)) / 1.2) >= 0 THEN 1 - (exp(-0.5 * ((-risk - ln(90)) / 1.2) * ((-risk - ln(90)) / 1.2)) / sqrt(2 * pi()) * ((1.0 / (1.0 + 0.2316419 * abs((-risk - ln(90)) / 1.2))) * (0.319381530 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(90)) / 1.2))) * (-0.356563782 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(90)) / 1.2))) * (1.781477937 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(90)) / 1.2))) * (-1.821255978 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(90)) / 1.2))) * 1.330274429)))))) ELSE (exp(-0.5 * ((-risk - ln(90)) / 1.2) * ((-risk - ln(90)) / 1.2)) / sqrt(2 * pi()) * ((1.0 / (1.0 + 0.2316419 * abs((-risk - ln(90)) / 1.2))) * (0.319381530 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(90)) / 1.2))) * (-0.356563782 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(90)) / 1.2))) * (1.781477937 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(90)) / 1.2))) * (-1.821255978 + (1.0 / (1.0 + 0.2316419 * abs((-risk - ln(90)) / 1.2))) * 1.330274429)))))) END) AS surv_90
FROM model_predictions WHERE model = 'aft'
