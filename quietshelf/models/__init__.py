"""Rating and reader models. Rows stay distributed; only coefficients are solved on the driver."""
