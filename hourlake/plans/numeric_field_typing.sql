SELECT data_date, data_hour, keypart AS "KeyPart", timeusec2 AS "TimeUsec2",
       videoposition AS "VideoPosition", podposition AS "PodPosition", adunitid AS "AdUnitId",
       topadunitid AS "TopAdUnitId", gfpcontentid AS "GfpContentId",
       advertiserid AS "AdvertiserId", creativeid AS "CreativeId", lineitemid AS "LineItemId",
       orderid AS "OrderId", creativeversion AS "CreativeVersion", dealid AS "DealId",
       yieldgroupcompanyid AS "YieldGroupCompanyId", adxaccountid AS "AdxAccountId",
       videofallbackposition AS "VideoFallbackPosition",
       measurable, viewable, codeserves, revenue, impressions, click
FROM typed_log
