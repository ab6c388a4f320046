-- The report's headway bands by whole minute of the day, both ends included, with their targets.
FROM (VALUES ('5-6a', 1, 300, 359, 10), ('6-7a', 2, 370, 410, 3), ('7-8a', 3, 430, 470, 3),
             ('8a-2p', 4, 490, 830, 10), ('2-8p', 5, 850, 1189, 5), ('8-10p', 6, 1210, 1309, 10),
             ('10p-12a', 7, 1330, 1430, 5)) bands(band, band_order, first_minute, last_minute, target)
