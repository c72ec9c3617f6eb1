SELECT date, symbol, open, high, low, close, volume, loaded_at FROM price_history
