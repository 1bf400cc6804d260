-- Reference result of the recommendation report query.
SELECT request_id, rank, model, price, budget_score, final_score, source FROM ranked
