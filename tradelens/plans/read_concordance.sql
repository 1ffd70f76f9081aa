SELECT hs6, sitc3 FROM concordance
