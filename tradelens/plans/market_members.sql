SELECT country, market, partner FROM markets
