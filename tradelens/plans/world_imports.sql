SELECT year, importer, hs6, value FROM world_imports
