"""Column expressions shared by all jobs. They use no UDFs, so Catalyst can optimize them."""
