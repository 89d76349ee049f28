"""Clean sample passages in a range of writing systems. All are synthetic test data."""

PASSAGES = {
    "English": "Yesterday we walked along the river to the old market, where farmers sell bread, cheese and fresh "
    "fruit. In the evening it began to rain, so everyone went home early.",
    "Vietnamese": "Hôm qua chúng tôi đi bộ dọc bờ sông đến khu chợ cũ, nơi nông dân bán bánh mì và trái cây tươi. "
    "Buổi tối trời bắt đầu mưa nên mọi người về nhà sớm.",
    "Russian": "Вчера мы шли вдоль реки к старому рынку, где фермеры продают хлеб, сыр и свежие фрукты. Вечером "
    "начался дождь, поэтому все рано вернулись домой.",
    "Greek": "Χθες περπατήσαμε δίπλα στο ποτάμι μέχρι την παλιά αγορά, όπου οι αγρότες πουλούν ψωμί, τυρί και φρέσκα "
    "φρούτα. Το βράδυ άρχισε να βρέχει και όλοι γύρισαν νωρίς στο σπίτι.",
    "Arabic": "مشينا أمس على طول النهر إلى السوق القديم حيث يبيع المزارعون الخبز والجبن والفواكه الطازجة. في المساء "
    "بدأ المطر يهطل فعاد الجميع إلى بيوتهم في وقت مبكر.",
    "Hebrew": "אתמול הלכנו לאורך הנהר אל השוק הישן, שם האיכרים מוכרים לחם, גבינה ופירות טריים. בערב התחיל לרדת גשם "
    "ולכן כולם חזרו הביתה מוקדם מאוד.",
    "Hindi": "कल हम नदी के किनारे पुराने बाज़ार तक गए, जहाँ किसान रोटी और ताज़े फल बेचते हैं। शाम को बारिश होने लगी, "
    "इसलिए सब लोग जल्दी घर लौट आए।",
    "Bengali": "গতকাল আমরা নদীর ধার দিয়ে হেঁটে পুরনো বাজারে গিয়েছিলাম, যেখানে কৃষকেরা রুটি ও তাজা ফল বিক্রি করেন। "
    "সন্ধ্যায় বৃষ্টি শুরু হলো, তাই সবাই তাড়াতাড়ি বাড়ি ফিরে গেল।",
    "Tamil": "நேற்று நாங்கள் ஆற்றின் கரை வழியாக பழைய சந்தைக்கு நடந்து சென்றோம். அங்கே விவசாயிகள் ரொட்டி மற்றும் புதிய "
    "பழங்களை விற்கிறார்கள். மாலையில் மழை பெய்ய தொடங்கியது, அதனால் எல்லோரும் வீடு திரும்பினர்.",
    "Thai": "เมื่อวาน พวกเรา เดิน ไป ตาม แม่น้ำ ถึง ตลาด เก่า ที่ ชาวนา ขาย ขนมปัง และ ผลไม้ สด ตอนเย็น ฝน เริ่ม ตก "
    "ทุกคน จึง กลับ บ้าน เร็ว",
    "Korean": "어제 우리는 강을 따라 오래된 시장까지 걸어갔다. 그곳에서 농부들은 빵과 신선한 과일을 판다. "
    "저녁에 비가 내리기 시작해서 모두 일찍 집으로 돌아갔다.",
    "Japanese": "きのう わたしたちは 川に そって ふるい 市場まで あるきました。 そこでは 農家の 人が パンや "
    "くだものを うって います。 ゆうがた 雨が ふりだした ので みんな はやく 家に かえりました。",
    "Katakana": "パン チーズ ミルク コーヒー サラダ スープ トマト レモン バナナ メロン ケーキ ジュース "
    "ピザ パスタ カレー ハム ワイン ビール バター ジャム ヨーグルト",
    "Chinese": "昨天 我们 沿着 河边 走到 老 市场， 那里 的 农民 卖 面包 和 新鲜 水果。 "
    "傍晚 开始 下雨， 所以 大家 很早 就 回家 了。",
    "Georgian": "გუშინ ჩვენ მდინარის გასწვრივ ძველ ბაზრამდე ფეხით მივედით, სადაც გლეხები პურს, ყველს და ახალ ხილს "
    "ყიდიან. საღამოს წვიმა დაიწყო, ამიტომ ყველა ადრე დაბრუნდა სახლში.",
}
