SELECT * FROM $purchase_events
