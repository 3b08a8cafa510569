SELECT upload_id, count(*) AS n_rows, count(predicted_sales) AS n_predicted, sum(predicted_sales) AS total_predicted,
       avg(predicted_sales) AS mean_predicted, count(e) AS n_labelled, avg(e) AS mae,
       100 * sum(e) / sum(weekly_sales) FILTER (e IS NOT NULL) AS wape_percent
FROM (SELECT *, if(weekly_sales > 0, abs(weekly_sales - predicted_sales), NULL) AS e FROM formula_scores)
GROUP BY upload_id
