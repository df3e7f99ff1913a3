"""Reports about riders and the deliveries they make."""
