-- Reference result of the best model query.
SELECT request_id, model, price, source, final_score FROM ranked WHERE rank = 1
