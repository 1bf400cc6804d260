-- Reference result of the feasibility query.
SELECT request_id, city, budget, model, price, final_score, infra_score, readiness_score, verdict FROM verdicts
