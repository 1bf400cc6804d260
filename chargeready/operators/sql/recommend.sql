-- Reference result of the recommend query.
SELECT request_id, city, budget, model, price, source, budget_score, final_score, rank FROM ranked
