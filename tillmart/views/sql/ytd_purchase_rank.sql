SELECT * EXCLUDE (lifetime_rank) FROM $purchase_ranks
