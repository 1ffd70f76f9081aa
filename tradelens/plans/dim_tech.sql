SELECT tech_code, label_en, tier, tier_rank FROM dim_tech
