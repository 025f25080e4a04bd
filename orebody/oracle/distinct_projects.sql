WITH p AS (
  SELECT * REPLACE (
    CAST(Est_Mine_Life AS DOUBLE) AS Est_Mine_Life,
    CAST(Cost_per_tonne AS DOUBLE) AS Cost_per_tonne,
    CAST(Sale_Price_per_tonne AS DOUBLE) AS Sale_Price_per_tonne,
    CAST(Net_Project_Value AS DOUBLE) AS Net_Project_Value,
    CAST(Cost_Stockpile_per_unit AS DOUBLE) AS Cost_Stockpile_per_unit,
    CAST(Cost_Mining_per_unit AS DOUBLE) AS Cost_Mining_per_unit,
    CAST(Cost_Total_per_unit AS DOUBLE) AS Cost_Total_per_unit,
    CAST(Project_Area_Size AS DOUBLE) AS Project_Area_Size,
    CAST(Project_Percent_Ownership AS DOUBLE) AS Project_Percent_Ownership,
    CAST(QT_Expl_Spend AS DOUBLE) AS QT_Expl_Spend,
    CAST(QT_Income AS DOUBLE) AS QT_Income,
    CAST(QT_Prod_Spend AS DOUBLE) AS QT_Prod_Spend,
    CAST(QT_Staff_Costs AS DOUBLE) AS QT_Staff_Costs,
    CAST(QT_Staff_and_Admin_Costs AS DOUBLE) AS QT_Staff_and_Admin_Costs,
    CAST(Resource_Indicated AS DOUBLE) AS Resource_Indicated,
    CAST(Resource_Inferred AS DOUBLE) AS Resource_Inferred,
    CAST(Resource_Measured AS DOUBLE) AS Resource_Measured,
    CAST(Resource_Actual_Amount AS DOUBLE) AS Resource_Actual_Amount,
    CAST(Commodity_Indicated AS DOUBLE) AS Commodity_Indicated,
    CAST(Commodity_Inferred AS DOUBLE) AS Commodity_Inferred,
    CAST(Commodity_Measured AS DOUBLE) AS Commodity_Measured,
    CAST(Commodity_Proven_Total AS DOUBLE) AS Commodity_Proven_Total,
    CAST(Commodity_Probable_Total AS DOUBLE) AS Commodity_Probable_Total,
    CAST(Commodity_Proven_Contained AS DOUBLE) AS Commodity_Proven_Contained,
    CAST(Commodity_Probable_Contained AS DOUBLE) AS Commodity_Probable_Contained,
    CAST(Commodity_Proven_Grade AS DOUBLE) AS Commodity_Proven_Grade,
    CAST(Commodity_Probable_Grade AS DOUBLE) AS Commodity_Probable_Grade,
    CAST(Commodity_Total_Resource AS DOUBLE) AS Commodity_Total_Resource,
    CAST(Commodity_Grade_Indicated AS DOUBLE) AS Commodity_Grade_Indicated,
    CAST(Commodity_Grade_Inferred AS DOUBLE) AS Commodity_Grade_Inferred,
    CAST(Commodity_Grade_Measured AS DOUBLE) AS Commodity_Grade_Measured,
    CAST(Commodity_Cut_Off AS DOUBLE) AS Commodity_Cut_Off,
    CAST(Proven_Probable_Total AS DOUBLE) AS Proven_Probable_Total,
    CAST(Commodity_Production_Cost_per_Unit AS DOUBLE) AS Commodity_Production_Cost_per_Unit,
    CAST(Commodity_Production_Qty AS DOUBLE) AS Commodity_Production_Qty,
    CAST(Commodity_Production_YTD AS DOUBLE) AS Commodity_Production_YTD,
    CAST(Commodity_Production_Grade AS DOUBLE) AS Commodity_Production_Grade,
    CAST(Commodity_Strip_Ratio AS DOUBLE) AS Commodity_Strip_Ratio,
    CAST(Processed_Tonnes AS DOUBLE) AS Processed_Tonnes,
    CAST(Processed_Grade AS DOUBLE) AS Processed_Grade,
    CAST(Processed_Commodity_Produced AS DOUBLE) AS Processed_Commodity_Produced,
    CAST(Processed_Commodity_Sold AS DOUBLE) AS Processed_Commodity_Sold,
    CAST(Total_Ore_Mined AS DOUBLE) AS Total_Ore_Mined,
    CAST(Total_Mined_Grade AS DOUBLE) AS Total_Mined_Grade,
    CAST(Drill_Grade_Low AS DOUBLE) AS Drill_Grade_Low,
    CAST(Drill_Grade_High AS DOUBLE) AS Drill_Grade_High,
    CAST(Drill_Width_Low AS DOUBLE) AS Drill_Width_Low,
    CAST(Drill_Width_High AS DOUBLE) AS Drill_Width_High,
    CAST(Drill_Depth_Low AS DOUBLE) AS Drill_Depth_Low,
    CAST(Drill_Depth_High AS DOUBLE) AS Drill_Depth_High,
    CAST(Drill_Length_Low AS DOUBLE) AS Drill_Length_Low,
    CAST(Drill_Length_High AS DOUBLE) AS Drill_Length_High,
    CAST(Drill_Metres_Drilled AS DOUBLE) AS Drill_Metres_Drilled,
    CAST(Drill_Intercepts_Low AS DOUBLE) AS Drill_Intercepts_Low,
    CAST(Drill_Intercepts_High AS DOUBLE) AS Drill_Intercepts_High
  ) FROM projects
)
SELECT DISTINCT * FROM p
