-- The 216 points of the standard search as text, the last axis varying fastest.
SELECT i::INT AS trial_id, ['3', '4', '5'][i // 72 + 1] AS max_depth,
       ['0.01', '0.05'][i // 36 % 2 + 1] AS learning_rate, ['100', '200', '300'][i // 12 % 3 + 1] AS n_estimators,
       ['0.3', '0.5', '0.7'][i // 4 % 3 + 1] AS colsample_bytree,
       ['75', '100'][i // 2 % 2 + 1] AS reg_lambda, ['75', '100'][i % 2 + 1] AS reg_alpha
FROM range(216) t(i)
