SELECT queue_id, feature, count(*) AS n,
       if(max(amount) - min(amount) > 1e-9 AND max(label) > min(label), corr(amount, label), NULL) AS correlation
FROM feature_values
WHERE split = 'train'
GROUP BY queue_id, feature
