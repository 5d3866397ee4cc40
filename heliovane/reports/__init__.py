"""Solar and wind potential reports. Each takes gold rows and runs without collecting them to the driver."""
