SELECT symbol, sector FROM sector_map
