SELECT * EXCLUDE (ytd_rank) FROM $purchase_ranks
