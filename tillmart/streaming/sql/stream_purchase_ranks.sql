SELECT * FROM $purchase_ranks WHERE paid_ts IS NOT NULL
