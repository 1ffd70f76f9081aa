SELECT * FROM rca_hs2
