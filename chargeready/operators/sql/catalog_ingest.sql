-- Reference result of the catalog ingest query.
SELECT model, price, source FROM catalog
