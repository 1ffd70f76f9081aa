SELECT hs2, desc_en FROM dim_hs2
