-- Reference result of the recommend top k query.
SELECT request_id, city, budget, model, price, source, budget_score, final_score, rank FROM ranked WHERE rank <= 3
